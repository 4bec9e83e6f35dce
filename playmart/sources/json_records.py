"""Parse raw JSON text into typed rows, with a validation status for each record.

Keys are case-sensitive. Missing keys and JSON nulls become null, and extra keys are ignored.
Numeric columns accept quoted or unquoted numbers and treat '' as null.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from playmart.functions.numbers import parse_number
from playmart.functions.text import is_blank, is_nonempty

STATUS_VALID = "good"
STATUS_BLANK = "blank"
STATUS_NOT_AN_OBJECT = "not_an_object"
STATUS_BAD_VALUE = "bad_value"
ERROR_STATUSES = (STATUS_NOT_AN_OBJECT, STATUS_BAD_VALUE)

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
SENTINEL_KEY = f"k{uuid.uuid4().hex}"
TOP_LEVEL_PATH_PATTERN = re.compile(
    r"""\$(?:\['([^']*)'\]|\["([^"]*)"\]|\.([^.\[]+))"""
)

# Match a number that exceeds double precision, outside string literals, and the text before it.
EXCESS_PRECISION_PATTERN = r"[\d.]{17}|[\d.]++[eE]-\d{3}"
HIGH_PRECISION_NUMBER_PATTERN = rf"(?=-?(?:{EXCESS_PRECISION_PATTERN}))-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,}}])"
HIGH_PRECISION_PREFIX_PATTERN = rf'\G((?:[^":]++|"(?:[^"\\]++|\\.)*+"|:(?!\s*+{HIGH_PRECISION_NUMBER_PATTERN}))*+:\s*+)'


def default_json_paths(schema: StructType) -> list[str]:
    """Return JSON paths that map each column to the top-level key of the same name."""
    return [f"$['{name}']" for name in schema.names]


def read_json_paths(spark: SparkSession, path: str) -> list[str]:
    """Read a JSONPaths file of the form ``{"jsonpaths": ["$['artist']", ...]}``."""
    return list(
        json.loads(spark.read.text(path, wholetext=True).first()[0])["jsonpaths"]
    )


def validate_json_paths(json_paths: Sequence[str], schema: StructType) -> None:
    """Raise ValueError unless there is exactly one JSON path per column."""
    if len(json_paths) != len(schema):
        raise ValueError(
            f"the path list has {len(json_paths)} entries for {len(schema)} columns"
        )


def with_json_object(
    df: DataFrame, data_type: DataType, text: Column | str = "text"
) -> DataFrame:
    """Add ``object``: ``text`` parsed as ``data_type`` if it is exactly one JSON object, else null.

    Spark stops parsing after the first value and ignores trailing content. To detect that, the text
    is wrapped in an array with a random sentinel as the second element. The sentinel is parsed in
    that position only if the text is a single value with no trailing content.
    """
    is_struct = isinstance(data_type, StructType)
    element_type = (
        StructType([*data_type, StructField(SENTINEL_KEY, StringType())])
        if is_struct
        else data_type
    )
    wrapper_schema = (
        StructType()
        .add(SENTINEL_KEY, ArrayType(element_type))
        .add("error", StringType())
    )
    wrapped = F.concat(
        F.lit(f'{{"{SENTINEL_KEY}":['), text, F.lit(f',{{"{SENTINEL_KEY}":""}}]}}')
    )
    parsed = _evaluate_once(F.from_json(wrapped, wrapper_schema, STRICT_JSON_OPTIONS))
    values = F.col("_frame")[SENTINEL_KEY]
    sentinel = F.get(values, 1)[SENTINEL_KEY]
    is_single_object = (
        F.col("_frame.error").isNull() & (F.size(values) == 2) & sentinel.isNotNull()
    )
    value = values[0].dropFields(SENTINEL_KEY) if is_struct else values[0]
    return (
        df.withColumn("_frame", parsed)
        .withColumn("object", F.when(is_single_object, value))
        .drop("_frame")
    )


def parse_records(
    df: DataFrame, schema: StructType, json_paths: Sequence[str]
) -> DataFrame:
    """Parse the ``text`` of each record, mapping JSON paths to columns by position.

    Adds the typed struct ``row``, the validation status ``verdict``, and ``column_name``, the first
    column that failed to cast, if any. ``text`` is set to null for valid records.
    """
    validate_json_paths(json_paths, schema)
    raw_values = F.col("_texts")
    status = (
        F.when(F.col("column_name").isNotNull(), STATUS_BAD_VALUE)
        .when(raw_values.isNotNull(), STATUS_VALID)
        .when(is_blank(F.col("text")), STATUS_BLANK)
        .otherwise(STATUS_NOT_AN_OBJECT)
    )
    return (
        _with_raw_values(df, schema.names, json_paths)
        .withColumn("row", _evaluate_once(cast_to_schema(raw_values, schema)))
        .withColumn(
            "column_name", first_invalid_column(raw_values, F.col("row"), schema)
        )
        .withColumn("verdict", status)
        .withColumn("text", F.when(~is_valid_record(), F.col("text")))
        .drop("_texts")
    )


def cast_to_schema(raw_values: Column, schema: StructType) -> Column:
    """Cast a struct of strings to ``schema``. Values that cannot be cast become null."""
    return F.struct(
        *(
            (
                raw_values[field.name].alias(field.name)
                if isinstance(field.dataType, StringType)
                else parse_number(raw_values[field.name], field.dataType).alias(
                    field.name
                )
            )
            for field in schema
        )
    )


def first_invalid_column(
    raw_values: Column, typed_row: Column, schema: StructType
) -> Column:
    """Return the name of the first column that ``cast_to_schema`` failed to cast, or null."""
    cast_failures = [
        F.when(
            is_nonempty(raw_values[field.name]) & typed_row[field.name].isNull(),
            field.name,
        )
        for field in schema
        if not isinstance(field.dataType, StringType)
    ]
    return F.coalesce(*cast_failures, F.lit(None).cast("string"))


def is_valid_record() -> Column:
    """Return whether a parsed record is valid and can be loaded."""
    return F.col("verdict") == STATUS_VALID


def is_rejected_record() -> Column:
    """Return whether a parsed record is rejected. Blank records are neither valid nor rejected."""
    return F.col("verdict").isin(*ERROR_STATUSES)


def select_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the typed rows of the valid records."""
    return parsed_df.filter(is_valid_record()).select("row.*")


def top_level_key(path: str) -> str | None:
    """Return the key in ``$['key']`` or ``$.key``, or None for a nested path."""
    match = TOP_LEVEL_PATH_PATTERN.fullmatch(path)
    return match and match[match.lastindex]


def _with_raw_values(
    df: DataFrame, columns: Sequence[str], json_paths: Sequence[str]
) -> DataFrame:
    """Add ``_texts``: a struct of the string at each path, or null if the record is not an object.

    Top-level keys are extracted in the same pass that validates the record. Only nested paths
    incur the cost of a second parse, as a variant.
    """
    keys = [top_level_key(path) for path in json_paths]
    unique_keys = [key for key in dict.fromkeys(keys) if key is not None] or ["unused"]
    parsed_df = with_json_object(
        df,
        _string_struct_type(unique_keys),
        _quote_high_precision_numbers(F.col("text")),
    )
    if unique_keys == keys:
        return parsed_df.withColumn(
            "_texts", F.col("object").cast(_string_struct_type(columns))
        ).drop("object")
    # Spark resolves field names case-insensitively, so rename the keys by position first.
    aliases = {key: f"key_{index}" for index, key in enumerate(unique_keys)}
    top_level = F.col("object").cast(_string_struct_type(list(aliases.values())))
    values = [
        (
            F.try_variant_get("_tree", path, "string")
            if key is None
            else top_level[aliases[key]]
        )
        for key, path in zip(keys, json_paths)
    ]
    raw_values = F.struct(*(value.alias(name) for name, value in zip(columns, values)))
    return (
        parsed_df.withColumn("_tree", F.try_parse_json("text"))
        .withColumn("_texts", F.when(F.col("object").isNotNull(), raw_values))
        .drop("object", "_tree")
    )


def _quote_high_precision_numbers(text: Column) -> Column:
    """Quote numbers that Spark's JSON parser would round when converting them to strings."""
    quoted = F.regexp_replace(
        text,
        f"{HIGH_PRECISION_PREFIX_PATTERN}({HIGH_PRECISION_NUMBER_PATTERN})",
        '$1"$2"',
    )
    return F.when(
        text.rlike(rf":\s*+-?(?:{EXCESS_PRECISION_PATTERN})"), quoted
    ).otherwise(text)


def _evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so downstream filters and projections do not re-evaluate it."""
    return F.explode(F.array(expr))


def _string_struct_type(field_names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in field_names])
