"""Table specifications: schema, partitioning and file layout."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from playmart.functions.times import epoch_week

LOAD_ID = "load_id"
DELIVERY = "delivery"
REVISION = "revision"
COLUMN_TYPES = {
    dtype.simpleString(): dtype
    for dtype in (
        StringType(),
        BinaryType(),
        BooleanType(),
        DateType(),
        TimestampNTZType(),
        ShortType(),
        IntegerType(),
        LongType(),
        FloatType(),
        DoubleType(),
    )
}


@dataclass(frozen=True)
class Partition:
    """A partition column and the expression that derives its value."""

    name: str
    data_type: str
    value: Callable[[], Column]

    @classmethod
    def by_column(cls, name: str, data_type: str) -> Partition:
        """Partition by an existing column."""
        return cls(name, data_type, lambda: F.col(name))

    @classmethod
    def by_month(cls, time_col: str) -> Partition:
        """Partition by the calendar month of a date or timestamp column."""
        return cls(
            "month", "date", lambda: F.trunc(F.col(time_col).cast("date"), "month")
        )

    @classmethod
    def by_week(cls, millis_col: str) -> Partition:
        """Partition an epoch-millisecond column into seven-day intervals."""
        return cls("week", "bigint", lambda: epoch_week(F.col(millis_col)))


LOAD_ID_PARTITION = Partition.by_column(LOAD_ID, "string")
BY_REVISION = Partition.by_column(REVISION, "bigint")


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, constraints and storage layout.

    ``key`` is not enforced on append; upserts match on it and audits report on it. ``not_null`` is
    enforced on every write. ``identity`` names a surrogate key column generated on append.

    ``order_by`` range-partitions each write, so rows with the same leading value are co-located
    while a hot key still spreads over consecutive files. ``buckets`` also hashes the leading
    column into that many buckets, which lets readers group and join on it without a shuffle but
    limits each bucket to one read task; use it only for keys without skew.

    By default every load has its own partition, which makes appends atomic and idempotent.
    A table partitioned ``BY_REVISION`` instead stores each upsert as a new partition, whose rows
    supersede earlier rows that match on ``revised_by`` (``key`` by default).

    ``lineage`` columns are stored alongside the declared ones, and are null unless a write supplies
    them. A lineage column named ``delivery`` defaults to the row's original load ID, which is
    preserved when partitions are merged. If set, ``max_file_rows`` caps the rows per file.
    """

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    identity: str | None = None
    order_by: tuple[str, ...] = ()
    buckets: int | None = None
    partitions: tuple[Partition, ...] = (LOAD_ID_PARTITION,)
    revised_by: tuple[str, ...] = ()
    lineage: Mapping[str, str] = field(default_factory=dict)
    max_file_rows: int | None = None

    @property
    def is_revised(self) -> bool:
        """Whether upserts add revisions (merge-on-read) instead of rewriting partitions."""
        return self.partitions == (BY_REVISION,)

    @property
    def retractions(self) -> TableSpec:
        """The spec of the tombstone table holding the identity values of retracted rows."""
        return TableSpec(
            f"{self.name}_retracted", {self.identity: self.types[self.identity]}
        )

    @property
    def columns(self) -> list[str]:
        """The declared column names, in order."""
        return list(self.types)

    @property
    def schema(self) -> StructType:
        """The declared columns as a Spark schema."""
        return StructType(
            [
                StructField(name, COLUMN_TYPES[dtype])
                for name, dtype in self.types.items()
            ]
        )

    @property
    def partition_columns(self) -> list[str]:
        """The partition column names, outermost first."""
        return [partition.name for partition in self.partitions]

    @property
    def stored_types(self) -> dict[str, str]:
        """The column types in catalog order: data, lineage, then partition columns."""
        partition_types = {
            partition.name: partition.data_type for partition in self.partitions
        }
        data_types = {
            name: dtype
            for name, dtype in self.types.items()
            if name not in partition_types
        }
        return {**data_types, **self.lineage, **partition_types}

    def definition(self) -> str:
        """Return the DDL that follows the table name in ``CREATE TABLE``."""
        columns = ", ".join(
            f"`{name}` {dtype}" for name, dtype in self.stored_types.items()
        )
        limit_option = (
            f", maxRecordsPerFile '{self.max_file_rows}'" if self.max_file_rows else ""
        )
        clauses = [
            f"({columns}) USING parquet",
            f"OPTIONS (partitionOverwriteMode 'dynamic'{limit_option})",
            f"PARTITIONED BY ({', '.join(self.partition_columns)})",
        ]
        if self.buckets:
            clauses.append(
                f"CLUSTERED BY ({self.order_by[0]}) SORTED BY ({', '.join(self.order_by)}) "
                f"INTO {self.buckets} BUCKETS"
            )
        return " ".join(clauses)

    def as_stored(self, df: DataFrame) -> DataFrame:
        """Add partition and missing lineage columns, then cast ``df`` to the storage schema."""
        derived = {partition.name: partition.value() for partition in self.partitions}
        derived |= {
            name: F.lit(None) for name in self.lineage if name not in df.columns
        }
        casts = (
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self.stored_types.items()
        )
        return df.withColumns(derived).selectExpr(*casts)

    def arrange(
        self, df: DataFrame, partition_cols: list[str], n_tasks: int | None = None
    ) -> DataFrame:
        """Repartition and sort ``df``, which must have the storage schema, for writing.

        ``partition_cols`` lists the partition columns whose values vary within ``df``. Unless
        ``n_tasks`` is given, adaptive query execution chooses the number of write tasks.
        """
        if not self.order_by:
            if n_tasks:
                return df.repartition(n_tasks)
            return df.hint("rebalance", *partition_cols) if partition_cols else df
        range_cols: list[str | Column] = [*partition_cols, *self.order_by]
        if self.buckets:
            range_cols.insert(
                len(partition_cols),
                F.pmod(F.hash(self.order_by[0]), F.lit(self.buckets)),
            )
        if self.identity:
            range_cols.append(self.identity)
        repartition_args = [n_tasks, *range_cols] if n_tasks else range_cols
        return df.repartitionByRange(*repartition_args).sortWithinPartitions(
            *self.partition_columns, *range_cols[len(partition_cols) :]
        )
