"""Forecast next week's daily plays for every listener location.

A single location is too noisy to estimate its own weekly seasonality. Its forecast is therefore its
exponentially weighted share of all plays, times the median total volume for that weekday. The decay
half-life, and a scale factor that shifts the mean towards the median, are tuned by backtesting on
the last observed week.
"""

from __future__ import annotations

from datetime import date
from itertools import product
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.events import has_valid_ts, filter_plays
from playmart.functions.numbers import sum_or_zero
from playmart.functions.text import is_nonempty
from playmart.functions.times import DAYS_PER_WEEK, to_epoch_day, utc_epoch_day
from playmart.learning.metrics import Evaluation
from playmart.operators.rows import count_duplicates
from playmart.scratch import materialize

HALF_LIVES_DAYS = (14, 28, 7)
SCALE_FACTORS = (0.9, 1.0, 0.8, 0.7, 1.1)
SEASONALITY_WEEKS = 5
DECIMALS = 6


def forecast_location_plays(events: DataFrame, first_day: date) -> DataFrame:
    """Return seven days of forecast, naive and actual plays per location seen before ``first_day``.

    The naive forecast repeats the previous week. Only ``actual_plays`` uses data from ``first_day``
    onwards.
    """
    start = to_epoch_day(first_day)
    plays = filter_plays(events).filter(has_valid_ts() & is_nonempty(F.col("location")))
    daily_counts = materialize(
        count_duplicates(
            plays.select("location", utc_epoch_day(F.col("ts")).alias("day")), "n"
        )
    )
    volumes = dict(
        daily_counts.filter(F.col("day") < start).groupBy("day").sum("n").collect()
    )
    half_life, factor = _tune_hyperparameters(
        daily_counts, volumes, start - DAYS_PER_WEEK
    )
    return _build_week_forecast(daily_counts, volumes, start).select(
        "location",
        F.date_from_unix_date("day").alias("play_date"),
        F.round(F.col(f"expected_{half_life}") * factor, DECIMALS).alias(
            "forecast_plays"
        ),
        "naive_plays",
        "actual_plays",
    )


def evaluate(forecasts: DataFrame) -> Evaluation:
    """Compute the mean absolute error of the forecast and of the naive baseline."""
    errors = forecasts.agg(
        *(
            _mean_absolute_error(F.col(name))
            for name in ("forecast_plays", "naive_plays")
        )
    )
    return Evaluation("location_forecast", "mean_absolute_error", *errors.first())


def _mean_absolute_error(forecast: Column) -> Column:
    return F.avg(F.abs(forecast - F.col("actual_plays")))


def _tune_hyperparameters(
    daily_counts: DataFrame, volumes: dict[int, int], start: int
) -> tuple[int, float]:
    """Grid-search the half-life and scale factor on the week from ``start``; ties go to the first."""
    grid = list(product(HALF_LIVES_DAYS, SCALE_FACTORS))
    error_columns = (
        _mean_absolute_error(F.col(f"expected_{half_life}") * factor)
        for half_life, factor in grid
    )
    error_row = (
        _build_week_forecast(daily_counts, volumes, start).agg(*error_columns).first()
    )
    errors = [round(error or 0.0, DECIMALS) for error in error_row]
    return grid[errors.index(min(errors))]


def _build_week_forecast(
    daily_counts: DataFrame, volumes: dict[int, int], start: int
) -> DataFrame:
    """Return the expected plays per half-life for each location and day in the week from ``start``."""
    past_volumes = {day: volume for day, volume in volumes.items() if day < start}
    latest_day = max(past_volumes, default=start)
    day, n = F.col("day"), F.col("n")

    def weighted_share(half_life: int) -> Column:
        weighted_total = sum(
            volume * 0.5 ** ((latest_day - d) / half_life)
            for d, volume in past_volumes.items()
        )
        weighted_plays = F.when(
            day < start, n * F.pow(0.5, (latest_day - day) / half_life)
        )
        return (F.sum(weighted_plays) / (weighted_total or 1.0)).alias(
            f"share_{half_life}"
        )

    def expected_plays(half_life: int) -> Column:
        return (F.col(f"share_{half_life}") * F.col("volume")).alias(
            f"expected_{half_life}"
        )

    two_week_counts = [
        sum_or_zero(F.when(day == start + i, n))
        for i in range(-DAYS_PER_WEEK, DAYS_PER_WEEK)
    ]
    locations = daily_counts.groupBy("location").agg(
        F.min("day").alias("first_day"),
        F.array(*two_week_counts).alias("counts"),
        *map(weighted_share, HALF_LIVES_DAYS),
    )
    weekday_volumes = F.lit(
        [
            _median_weekday_volume(past_volumes, start + offset)
            for offset in range(DAYS_PER_WEEK)
        ]
    )
    offset = F.col("offset")
    return (
        locations.filter(F.col("first_day") < start)
        .select("*", F.posexplode(weekday_volumes).alias("offset", "volume"))
        .select(
            "location",
            (offset + start).alias("day"),
            F.col("counts")[offset].alias("naive_plays"),
            F.col("counts")[offset + DAYS_PER_WEEK].alias("actual_plays"),
            *map(expected_plays, HALF_LIVES_DAYS),
        )
    )


def _median_weekday_volume(past_volumes: dict[int, int], day: int) -> float:
    """Return the weekday's median volume in recent weeks, which is robust to outages and spikes."""
    same_weekdays = (
        day - DAYS_PER_WEEK * weeks for weeks in range(1, SEASONALITY_WEEKS + 1)
    )
    earliest_day = min(past_volumes, default=day)
    return float(
        median(
            [past_volumes.get(d, 0) for d in same_weekdays if d >= earliest_day] or [0]
        )
    )
