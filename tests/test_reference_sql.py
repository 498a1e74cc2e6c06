"""Every job with reference SQL gives the same rows as DuckDB over the same tables."""

import importlib
import json
import os

import pytest

from oracle import duck, frames_match

MODULES = ["quotes", "features", "profiles", "training_sets", "forecasts", "bars", "trials"]
KEY_CANDIDATES = [
    "model_name", "experiment", "venue_id", "asset_id", "trade_date", "bar_start", "search_id",
    "trial_id", "file_name", "line_no", "column_name", "col_a", "col_b", "predictor", "split",
    "asset_a", "asset_b", "trade_id", "fold", "event_id", "rank", "price_direction", "symbol", "scope", "feature",
]


def cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"tickframe.plans.{m}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, attr), id=attr[:-4].lower()))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    d = os.path.join(data_root, request.param)
    return d, duck(d)


@pytest.mark.parametrize("job,sql", cases())
def test_job_matches_reference_sql(spark, tables, job, sql):
    data_dir, con = tables
    got = job(spark, data_dir).toPandas()
    want = con.execute(sql).df()
    for column in got.columns[got.columns.str.endswith("_json")]:  # numbers can be written in several ways
        got[column], want[column] = got[column].map(json.loads), want[column].map(json.loads)
    key = [c for c in KEY_CANDIDATES if c in got.columns]
    problems = frames_match(got, want, key)
    assert not problems, problems[:5]
