"""Data quality checks on raw JSON: load errors, schema drift and late-arriving data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, VariantType

from playmart.functions.events import is_play
from playmart.functions.times import utc_date
from playmart.plans import staging
from playmart.scratch import ScratchSpace
from playmart.sources import json_records
from playmart.sources.dataset import RawSource
from playmart.tables import TableSpec, Warehouse
from playmart.tables.schema import REJECTED_LOG_LINES, STAGING_SONGS

LOAD_ERRORS = TableSpec("load_errors", {"source": "string", **REJECTED_LOG_LINES.types})

# Maps the first word of a Spark variant type name to its JSON type. All other types are numeric.
JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}


def record_load_errors(
    warehouse: Warehouse, raw_source: RawSource, load_id: str | None = None
) -> None:
    """Validate a raw source without loading it, and append its invalid records to load_errors."""
    spark = warehouse.spark
    with ScratchSpace(spark) as scratch:
        log_df = staging.parse_log(raw_source.log_records(spark), raw_source.log_paths)
        songs_df = staging.parse_songs(raw_source.song_records(spark))
        log_errors_df, song_errors_df = (
            staging.bad_records(scratch.store(df.drop("row"))).withColumn(
                "source", F.lit(name)
            )
            for name, df in (("log", log_df), ("song", songs_df))
        )
        warehouse.append(
            LOAD_ERRORS, log_errors_df.unionByName(song_errors_df), load_id
        )


def detect_key_drift(spark: SparkSession, raw_source: RawSource) -> DataFrame:
    """Count records by top-level JSON key and value type, flagging keys that map to a column."""
    song_paths = json_records.default_json_paths(STAGING_SONGS.schema)
    log_df = _count_json_keys(
        "log", raw_source.log_records(spark), raw_source.log_paths
    )
    return log_df.unionByName(
        _count_json_keys("song", raw_source.song_records(spark), song_paths)
    )


def count_late_arrivals(records_df: DataFrame, json_paths: Sequence[str]) -> DataFrame:
    """Count valid log records by delivery date and number of days late."""
    valid_df = staging.parse_log(records_df, json_paths).filter(
        json_records.is_valid_record()
    )
    counts_df = (
        valid_df.select("delivered_at", "row.ts", "row.page")
        .withColumn("delivery_date", F.col("delivered_at").cast("date"))
        .withColumn("days_late", F.date_diff("delivery_date", utc_date(F.col("ts"))))
        .groupBy("delivery_date", "days_late")
        .agg(F.count("*").alias("n_events"), F.count_if(is_play()).alias("n_plays"))
    )
    daily_total = F.sum("n_events").over(Window.partitionBy("delivery_date"))
    return counts_df.withColumn("share", F.col("n_events") / daily_total)


def _count_json_keys(
    source: str, records_df: DataFrame, json_paths: Sequence[str]
) -> DataFrame:
    parsed_df = json_records.with_json_object(
        records_df, MapType(StringType(), VariantType())
    )
    entries_df = parsed_df.select(F.explode("object").alias("json_key", "value"))
    spark_type = F.coalesce(
        F.substring_index(F.schema_of_variant("value"), "<", 1), F.lit("VOID")
    )
    type_map = F.create_map(
        *(F.lit(name) for pair in JSON_TYPES.items() for name in pair)
    )
    json_type = F.coalesce(F.try_element_at(type_map, spark_type), F.lit("number"))
    mapped_keys = [
        key for key in map(json_records.top_level_key, json_paths) if key is not None
    ]
    return (
        entries_df.groupBy(
            F.lit(source).alias("source"), "json_key", json_type.alias("json_type")
        )
        .agg(F.count("*").alias("n_records"))
        .withColumn("is_mapped", F.col("json_key").isin(mapped_keys))
    )
