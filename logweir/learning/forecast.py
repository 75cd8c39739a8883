"""Forecast hourly log volume for loader capacity planning."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.times import HOUR, time_slot
from logweir.operators.filters import filter_not_null
from logweir.scratch import materialize

# A role's own seasonality outweighs the fleet-wide prior once this many of its rows are expected in a seasonal bucket.
PRIOR_ROWS = 1000


def forecast_volume(
    history: DataFrame, first_day: date, training_days: int, forecast_days: int
) -> DataFrame:
    """Return `forecast_rows` and `actual_rows` per role and hour for the days after the training period.

    The forecast is the role's mean hourly volume times a seasonal factor, bucketed by hour of day and by
    weekday or weekend. Low-volume roles have too few rows to estimate their own factors, so the factors are shrunk
    towards the fleet-wide ones.
    """
    if training_days < 7:
        raise ValueError("training needs a whole week, to see every season")
    start = (first_day - date(1970, 1, 1)).days * 24
    split = start + training_days * 24
    end = start + (training_days + forecast_days) * 24
    in_period = (F.col("time_stamp") >= _hour_to_timestamp(F.lit(start))) & (
        F.col("time_stamp") < _hour_to_timestamp(F.lit(end))
    )
    rows = (
        filter_not_null(history, "role")
        .filter(in_period)
        .withColumn("hour", time_slot("time_stamp", HOUR))
    )
    counts = materialize(rows.groupBy("role", "hour").agg(F.count("*").alias("rows")))

    is_training = F.col("hour") < split
    roles = counts.filter(is_training).select("role").distinct()
    hourly_counts = (
        roles.withColumn("hour", F.explode(F.sequence(F.lit(start), F.lit(end - 1))))
        .join(counts, ["role", "hour"], "left")
        .fillna(0, "rows")
        .withColumn("season", _seasonal_bucket(F.col("hour")))
    )
    forecast = hourly_counts.filter(~is_training).join(
        _seasonal_means(hourly_counts.filter(is_training)), ["role", "season"]
    )
    return forecast.select(
        "role",
        _hour_to_timestamp(F.col("hour")).alias("hour_start"),
        F.col("rows").alias("actual_rows"),
        "forecast_rows",
    )


def _seasonal_means(hourly_counts: DataFrame) -> DataFrame:
    """Compute `role, season, forecast_rows` from one row per role and training hour."""
    seasons = hourly_counts.groupBy("role", "season").agg(
        F.sum("rows").alias("seen"), F.count("*").alias("hours")
    )
    by_role = Window.partitionBy("role")
    seasons = seasons.withColumn(
        "level", F.sum("seen").over(by_role) / F.sum("hours").over(by_role)
    )
    expected = F.col("level") * F.col("hours")
    fleet_factors = seasons.groupBy("season").agg(
        (F.sum("seen") / F.sum(expected)).alias("fleet_factor")
    )
    factor = (F.col("seen") + PRIOR_ROWS * F.col("fleet_factor")) / (
        expected + PRIOR_ROWS
    )
    return seasons.join(fleet_factors, "season").select(
        "role", "season", (F.col("level") * factor).alias("forecast_rows")
    )


def _hour_to_timestamp(hour: Column) -> Column:
    return F.timestamp_seconds(hour.cast("bigint") * HOUR)


def _seasonal_bucket(hour: Column) -> Column:
    is_weekend = F.weekday(_hour_to_timestamp(hour)) >= 5
    return F.pmod(hour, F.lit(24)) + 24 * is_weekend.cast("int")
