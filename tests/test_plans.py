"""Physical plans: built-in expressions only, filters at the scan, bounded windows."""

from __future__ import annotations

import datetime as dt

from starloom.plans import bronze
from starloom.plans.pipeline import read


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _fact_scans(df) -> int:
    """Scans of the fact that the finished query ran; a reused exchange scans nothing.

    Of the tables in these reports, only the fact has columns named order_*.
    """
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    return sum("FileScan" in line and "order_" in line for line in final.splitlines())


def test_daily_extract_filter_reaches_the_scan(spark, data_dir):
    source = str(data_dir / "sf0.001")
    df = bronze.daily_extract(spark, source, dt.date(2024, 12, 31))["customers"]
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(last_update), EqualTo(last_update" in plan
