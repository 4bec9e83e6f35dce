"""Tests for column expressions against manually computed values."""

from __future__ import annotations

from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, LongType, ShortType

from playmart.functions import numbers, text, times
from tests.support import frame, settings

# Each case is (epoch milliseconds, start time, (hour, day, ISO week, month, year, weekday)).
CALENDAR_CASES = [
    (1999, datetime(1970, 1, 1, 0, 0, 1), (0, 1, 1, 1, 1970, 4)),
    (-1999, datetime(1969, 12, 31, 23, 59, 59), (23, 31, 1, 12, 1969, 3)),
    (1541106106796, datetime(2018, 11, 1, 21, 1, 46), (21, 1, 44, 11, 2018, 4)),
    (1546214400000, datetime(2018, 12, 31), (0, 31, 1, 12, 2018, 1)),
    (1582934400000, datetime(2020, 2, 29), (0, 29, 9, 2, 2020, 6)),
    (1609718399999, datetime(2021, 1, 3, 23, 59, 59), (23, 3, 53, 1, 2021, 0)),
    (4102444800000, datetime(2100, 1, 1), (0, 1, 53, 1, 2100, 5)),
    (None, None, (None,) * 6),
    (2**63 - 1, None, (None,) * 6),
    (-(2**63), None, (None,) * 6),
]


def apply_column_function(spark, function, values: list) -> list:
    return (
        frame(spark, x=values)
        .select(function(F.col("x")))
        .toArrow()
        .column(0)
        .to_pylist()
    )


@pytest.mark.parametrize("zone", ["UTC", "America/St_Johns"])
def test_calendar_fields_ignore_session_time_zone(spark, zone):
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        start_time_col = times.start_time(F.col("ts"))
        millis_df = frame(spark, ts=pa.array([row[0] for row in CALENDAR_CASES]))
        rows = millis_df.select(
            "ts",
            start_time_col,
            F.struct(*times.calendar_fields(start_time_col).values()),
        ).collect()
    assert [(ts, start, tuple(fields)) for ts, start, fields in rows] == CALENDAR_CASES


def test_utc_date_floors_while_start_time_truncates_toward_zero(spark):
    assert apply_column_function(spark, times.utc_date, [-500, 0]) == [
        date(1969, 12, 31),
        date(1970, 1, 1),
    ]
    assert apply_column_function(spark, times.start_time, [-500]) == [
        datetime(1970, 1, 1)
    ]


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (
            ShortType(),
            {
                "7": 7,
                "-32768": -32768,
                "40000": None,
                "1.5": None,
                "2e3": 2000,
                "x": None,
            },
        ),
        (
            LongType(),
            {
                "1.6E12": 1_600_000_000_000,
                str(2**63): None,
                "1e-30": None,
                "1e99": None,
            },
        ),
        (
            FloatType(),
            {
                "1.5": 1.5,
                "-2": -2.0,
                "1e50": None,
                "NaN": None,
                "1f": None,
                "3:41": None,
            },
        ),
    ],
)
def test_parse_number_returns_null_for_invalid_or_out_of_range_values(
    spark, ansi, kind, cases
):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = apply_column_function(
            spark, lambda value: numbers.parse_number(value, kind), list(cases)
        )
    assert parsed == list(cases.values())


def test_name_normalization_preserves_accents_and_tabs(spark):
    cases = {"  CAFÉ   Noir ": "café noir", "a\tb": "a\tb", "ΟΣ": "ος", None: None}
    assert apply_column_function(spark, text.fold_name, list(cases)) == list(
        cases.values()
    )


def test_platform_is_first_parenthesized_token_of_user_agent(spark):
    cases = {
        "A ( Big TV ; x)": "Big TV",
        "A (Car": "Car",
        "A () (B)": None,
        "bare": None,
        None: None,
    }
    assert apply_column_function(spark, text.platform, list(cases)) == list(
        cases.values()
    )
