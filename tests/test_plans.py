"""Physical plans keep the properties the jobs rely on at scale.

No row-at-a-time Python UDFs, no exchange to a single partition (which an
unpartitioned window or a global sort would need), scans that read only the
columns a job uses, and date filters pushed into the scan.
"""

import re

import pytest

from tickframe.plans import bars, features, forecasts, profiles, quotes, training_sets

JOBS = {
    "compute_features": lambda s, d: features.daily_features(s, d),
    "daily_return": features.daily_return,
    "rsi": features.rsi,
    "baseline_metrics": forecasts.baseline_metrics,
    "correlation_matrix": profiles.correlation_matrix,
    "describe_series": profiles.describe_series,
    "tail_rows": quotes.tail_rows,
    "split_boundaries": training_sets.split_boundaries,
    "hourly_bars": bars.build_hourly_bars,
    "forecast_errors": forecasts.forecast_errors,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_row_udfs_and_no_single_partition(spark, sf001, name):
    plan = _plan(JOBS[name](spark, sf001))
    assert "BatchEvalPython" not in plan
    assert "SinglePartition" not in plan
    for line in plan.splitlines():
        if "windowspecdefinition(" in line:
            assert re.search(r"windowspecdefinition\((venue_id|asset_id|model_name|col_a)", line), line


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(features.daily_return(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(c.split(":")[0] for c in schema.split(",")) == [
        "asset_id", "close", "loaded_at", "trade_date", "venue_id"]


def test_date_filter_reaches_the_scan(spark, sf001):
    plan = _plan(quotes.filter_since(spark, sf001, "2020-01-01"))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "trade_date" in pushed


def test_target_jobs_read_only_the_target_before_the_indicators(spark, sf001):
    plan = features.multi_asset_training_set(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line and "daily_quotes" in line]
    assert pushed and any("EqualTo(asset_id,101)" in line for line in pushed)
