"""Table specifications and the Parquet-backed warehouse that stores the tables."""

from playmart.tables.spec import BY_REVISION, DELIVERY, LOAD_ID, Partition, TableSpec
from playmart.tables.warehouse import Warehouse, distinct_values, new_load_id, stored

__all__ = [
    "BY_REVISION",
    "DELIVERY",
    "LOAD_ID",
    "Partition",
    "TableSpec",
    "Warehouse",
    "distinct_values",
    "new_load_id",
    "stored",
]
