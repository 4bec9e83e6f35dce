"""Column profiling for flat tables of string and numeric columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Compute null, empty and exact distinct counts, min/max and maximum length for each column.

    The basic statistics take a single pass. For the distinct counts, the table is unpivoted into
    (column, value) pairs, which are partially deduplicated before the shuffle.
    """
    is_text = {
        field.name: isinstance(field.dataType, StringType) for field in df.schema
    }
    stats_df = df.agg(
        F.array(*map(_column_stats, is_text, is_text.values())).alias("figures")
    )
    distinct_counts = _count_distinct_values(df)
    return (
        stats_df.select(F.inline("figures"))
        .join(distinct_counts, "column_name", "left")
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            "n_rows",
            "n_null",
            F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"),
            "n_empty",
            "max_chars",
            "min_value",
            "max_value",
        )
    )


def _column_stats(name: str, is_text: bool) -> Column:
    value = F.col(name)
    numeric_value = F.nanvl(value.cast("double"), F.lit(None))
    null_value = F.lit(None)
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count("*").alias("n_rows"),
        (F.count("*") - F.count(value)).alias("n_null"),
        (F.count_if(value == "") if is_text else null_value)
        .cast("bigint")
        .alias("n_empty"),
        (F.max(F.length(value)) if is_text else null_value)
        .cast("int")
        .alias("max_chars"),
        (null_value if is_text else F.min(numeric_value))
        .cast("double")
        .alias("min_value"),
        (null_value if is_text else F.max(numeric_value))
        .cast("double")
        .alias("max_value"),
    )


def _count_distinct_values(df: DataFrame) -> DataFrame:
    """Count distinct values per column, unpivoting each type separately to preserve precision."""
    type_mapping = {"string": "string", "float": "double", "double": "double"}
    target_types = {
        name: type_mapping.get(dtype, "bigint") for name, dtype in df.dtypes
    }
    stack_args = ", ".join(
        f"'{name}', "
        + ", ".join(
            f"CAST({f'`{name}`' if sql_type == target_type else 'NULL'} AS {sql_type})"
            for sql_type in ("string", "bigint", "double")
        )
        for name, target_type in target_types.items()
    )
    unpivoted_df = df.selectExpr(
        f"stack({len(target_types)}, {stack_args}) AS (column_name, text, whole, fraction)"
    )
    return (
        unpivoted_df.filter(
            "text IS NOT NULL OR whole IS NOT NULL OR fraction IS NOT NULL"
        )
        .distinct()
        .groupBy("column_name")
        .agg(F.count("*").alias("n_distinct"))
    )
