"""Machine learning plans. Models that need a time-based split train on the first three weeks of December 2023."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from logweir.learning import attribution, forecast, hosts, incidents, templates
from logweir.sources.tables import read_table

FIRST_DAY = date(2023, 12, 1)
TRAINING_DAYS = 21
FORECAST_DAYS = 6
FIRST_SCORED_SHARD = f"{FIRST_DAY + timedelta(TRAINING_DAYS):%Y%m%d}"


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_history")


def predict_host_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each host's role from its services, to label hosts with a missing role."""
    return hosts.predict_host_role(_read_history(spark, data_dir))


def predict_missing_ident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which service wrote each message, to attribute rows with a missing `ident`."""
    return attribution.predict_missing_ident(
        _read_history(spark, data_dir), FIRST_SCORED_SHARD
    )


def cluster_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hosts by their service distribution and report each host's distance from its cluster."""
    return hosts.cluster_hosts(_read_history(spark, data_dir))


def forecast_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each role's hourly volume over six days, as forecast and as it turned out."""
    return forecast.forecast_volume(
        _read_history(spark, data_dir), FIRST_DAY, TRAINING_DAYS, FORECAST_DAYS
    )


def score_unusual_host_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's daily anomaly score relative to its role, for days after the training period."""
    return hosts.score_unusual_host_days(
        _read_history(spark, data_dir), FIRST_SCORED_SHARD
    )


HOST_DAY_SURPRISE_SQL = f"""
WITH taken AS (SELECT * FROM log_history WHERE host IS NOT NULL AND role IS NOT NULL AND ident IS NOT NULL),
training AS (SELECT * FROM taken WHERE shard < '{FIRST_SCORED_SHARD}')
SELECT shard, host, role, count(*) AS row_count,
       avg(-ln((coalesce(c, 0) + 1) / (coalesce(n, 0) + (SELECT count(DISTINCT ident) FROM training) + 1))) AS surprise
FROM taken
LEFT JOIN (SELECT role, ident, count(*) AS c FROM training GROUP BY ALL) USING (role, ident)
LEFT JOIN (SELECT role, count(*) AS n FROM training GROUP BY ALL) USING (role)
WHERE shard >= '{FIRST_SCORED_SHARD}' GROUP BY shard, host, role
"""


def mine_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine log templates and annotate each row with the template for its message."""
    return templates.mine_templates(
        _read_history(spark, data_dir).select(
            "shard", "time_stamp", "host", "ident", "message"
        )
    )


def group_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group co-occurring anomalous messages in the log history into incidents, each with a likely root cause."""
    return incidents.group_incidents(_read_history(spark, data_dir))


def trace_service_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages of in-house services, reporting the affected services and initial message of each."""
    return incidents.group_incidents(
        read_table(spark, data_dir, "service_history"), by_service=True
    )
