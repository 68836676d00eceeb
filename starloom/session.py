"""A Spark session configured for warehouse runs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the warehouse jobs rely on: adaptive execution (runtime join
# choice, partition coalescing, skewed-partition splitting), UTC session
# time, and exact decimal arithmetic.
WAREHOUSE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
}


def build_session(master: str | None = None, app_name: str = "starloom",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the warehouse settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**WAREHOUSE_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
