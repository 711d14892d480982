"""Each job with reference SQL returns the same rows as that statement run in DuckDB."""

import math
import os

import duckdb
import pandas as pd
import pytest

from ratewatch.plans import history, ingest, live, profiles, serving, uploads
from ratewatch.plans.reference_sql import BY_QUERY

MODULES = [history, ingest, live, serving, uploads, profiles]
TABLES = ["comment_log", "delivery_log", "upload_files", "report_runs"]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def normalized(df: pd.DataFrame) -> list[tuple]:
    out = []
    for row in df.itertuples(index=False):
        vals = []
        for v in row:
            if isinstance(v, pd.Timestamp) or hasattr(v, "tzinfo"):
                ts = pd.Timestamp(v)
                ts = ts.tz_localize("UTC") if ts.tzinfo is None else ts.tz_convert("UTC")
                vals.append(("ts", ts.value // 1000))
            elif isinstance(v, float):
                vals.append(("f", None if math.isnan(v) else v))
            elif v is None or (not isinstance(v, (list, tuple, str, bytes)) and pd.isna(v)):
                vals.append(("n", None))
            else:
                vals.append(("v", v))
        out.append(tuple(vals))
    return sorted(out, key=lambda t: repr([x for x in t if x[0] != "f"]))


def close(a, b):
    if a[0] == "f" or b[0] == "f":
        x, y = a[1], b[1]
        if x is None or y is None:
            return x is None and y is None
        return abs(x - y) <= 1e-9 * (1 + abs(y))
    return a == b


@pytest.fixture(scope="module", params=os.environ.get("REFERENCE_SQL_SETS", "sf0.01,odd").split(","))
def data(request, data_root):
    path = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return path, con


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_job_matches_reference_sql(spark, data, name):
    path, con = data
    expected = con.sql(BY_QUERY[name]).df()
    got = job(name)(spark, path).toPandas()
    assert list(got.columns) == list(expected.columns)
    g, e = normalized(got), normalized(expected)
    assert len(g) == len(e)
    for a, b in zip(g, e):
        assert all(close(x, y) for x, y in zip(a, b)), (a, b)
