"""Plain-Python reference implementations of the workload's rules, used to check the Spark
jobs on the test tables row by row."""

from __future__ import annotations

import base64
import binascii
import json
import math
import re

import pandas as pd
import pyarrow.parquet as pq

_NUM = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
_INT = re.compile(r"^[+-]?[0-9]{1,19}$")
_B64 = re.compile(r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$")
_INF = {"inf", "+inf", "-inf", "infinity", "+infinity", "-infinity"}


def strip(s: str) -> str:
    return s.strip()


def parse_number(s: str):
    """(value or None, infinite) of trimmed decimal text."""
    t = strip(s)
    if _INT.match(t):
        v = int(t)
        return (v if -(2**63) <= v < 2**63 else None), False
    if _NUM.match(t):
        d = float(t)
        if math.isinf(d):
            return None, True
        v = int(d)
        return (v if -(2**63) <= v < 2**63 else None), False
    return None, t.lower() in _INF


def lenient(s):
    if s is None or s == "":
        return 0, False
    return parse_number(s)


def history_time(s):
    return None if s is None else parse_number(s)[0]


def default_key(s):
    return ("unknown" if s in (None, "") else s).strip()


def rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def baseline(comment_rows) -> pd.DataFrame:
    agg = {}
    for r in comment_rows:
        k = r["subreddit"]
        if k is None:
            continue
        t = history_time(r["created_utc"])
        a = agg.setdefault(k, [0, None, None])
        a[0] += 1
        if t is not None:
            a[1] = t if a[1] is None else min(a[1], t)
            a[2] = t if a[2] is None else max(a[2], t)
    out = []
    for k, (tot, e, l) in agg.items():
        h = None if e is None else (l - e) / 3600.0
        out.append((k, tot, e, l, h, None if h is None else tot / (h + 0.0001)))
    return pd.DataFrame(out, columns=["subreddit", "total_comments", "earliest_ts", "latest_ts", "hours_covered",
                                      "avg_comments_per_hour"])


def history_slice(comment_rows, ratio=0.75):
    ordered = sorted(comment_rows, key=lambda r: r["seq"])
    return ordered[: int(len(ordered) * ratio)]


def check_message(data, arrived_s):
    """(subreddit, epoch, reason) of one message."""
    if data is None or not _B64.match(data):
        return None, None, "bad_base64"
    raw = base64.b64decode(data)
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return None, None, "bad_utf8"
    try:
        v = json.loads(text)  # reads the bare words NaN and Infinity as numbers
    except (ValueError, binascii.Error):
        return None, None, "bad_json"
    if not isinstance(v, dict):
        return None, None, "not_object"
    if "ingested_epoch" in v:
        e = v["ingested_epoch"]
        if isinstance(e, bool) or not isinstance(e, (int, float)) or not math.isfinite(e):
            return None, None, "bad_epoch"
    if "subreddit" in v and (not isinstance(v["subreddit"], str) or v["subreddit"] == ""):
        return None, None, "bad_key"
    return v.get("subreddit", "unknown"), float(v["ingested_epoch"]) if "ingested_epoch" in v else arrived_s, None


def messages(delivery_rows):
    """Every message of every row (copies included):
    (delivery_id, position, shard, sequence_number, arrived_at, subreddit, epoch, reason)."""
    out = []
    for row in delivery_rows:
        arrived = row["arrived_at"]
        for i, rec in enumerate(row["records"], start=1):
            s, e, reason = check_message(rec["kinesis"]["data"], arrived.timestamp())
            out.append((row["delivery_id"], i, row["shard_id"], rec["kinesis"]["sequence_number"], arrived, s, e, reason))
    return out


def counters(msgs, window_s=300, ttl_s=3600) -> pd.DataFrame:
    c = {}
    for d, p, sh, sq, arrived, s, e, reason in msgs:
        if reason is not None:
            continue
        w = math.floor(e / window_s) * window_s
        x = c.setdefault((s, w), [0, None])
        x[0] += 1
        x[1] = arrived if x[1] is None else max(x[1], arrived)
    return pd.DataFrame([(s, w, v[0], math.floor(v[1].timestamp()) + ttl_s) for (s, w), v in c.items()],
                        columns=["subreddit", "window_start", "comment_count", "expiry_time"])


def report(base: pd.DataFrame, current: pd.DataFrame, min_total=1000, threshold=2.0, window_s=300) -> pd.DataFrame:
    j = base[base.total_comments >= min_total].merge(current, on="subreddit")
    out = []
    for r in j.itertuples():
        cph = r.comment_count * (3600 / window_s)
        b = r.avg_comments_per_hour
        ratio = cph / b if (b is not None and not pd.isna(b) and b > 0) else 0.0
        out.append((r.subreddit, r.comment_count, cph, None if pd.isna(b) else b, ratio,
                    "TRENDING" if ratio >= threshold else "NORMAL"))
    return pd.DataFrame(out, columns=["subreddit", "current_5min", "current_per_hour", "baseline_per_hour", "ratio",
                                      "status"])


def same(got: pd.DataFrame, exp: pd.DataFrame, key: list[str]) -> None:
    """Assert equal rows (floats to 1e-9 relative), ignoring order."""
    assert list(sorted(got.columns)) == list(sorted(exp.columns)), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), (len(got), len(exp))
    g = got[list(exp.columns)].sort_values(key).reset_index(drop=True)
    e = exp.sort_values(key).reset_index(drop=True)
    for c in e.columns:
        a, b = g[c], e[c]
        if a.dtype.kind == "f" or b.dtype.kind == "f":
            a, b = a.astype(float), b.astype(float)
            ok = ((a - b).abs() <= 1e-9 * (1 + b.abs())) | (a.isna() & b.isna())
        else:
            ok = (a.astype(object) == b.astype(object)) | (a.isna() & b.isna())
        assert ok.all(), (c, g[~ok].head(3).to_dict("records"), e[~ok].head(3).to_dict("records"))
