"""Jobs over the sf0.01 test tables, checked against the plain-Python reference rules."""

import datetime as dt
import json
import math
import os

import pandas as pd
import pytest

from pyspark.sql import functions as F

from ratewatch.plans import history, ingest, live, profiles, serving, uploads
from tests import reference as ref


@pytest.fixture(scope="module", params=os.environ.get("JOB_TABLE_SETS", "sf0.01,odd").split(","))
def sf01(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def tables(sf01):
    return {
        "comments": ref.rows(os.path.join(sf01, "comment_log.parquet")),
        "deliveries": ref.rows(os.path.join(sf01, "delivery_log.parquet")),
        "runs": ref.rows(os.path.join(sf01, "report_runs.parquet")),
    }


@pytest.fixture(scope="module")
def msgs(tables):
    return ref.messages(tables["deliveries"])


@pytest.fixture(scope="module")
def unique_msgs(msgs):
    seen, out = set(), []
    for m in msgs:
        if (m[0], m[1]) not in seen:
            seen.add((m[0], m[1]))
            out.append(m)
    return out


def test_number_and_text_rules(spark, sf01, tables):
    c = tables["comments"]
    exp = pd.DataFrame([(r["seq"], ref.lenient(r["created_utc"])[0], ref.lenient(r["score"])[0],
                         ref.lenient(r["created_utc"])[1] or ref.lenient(r["score"])[1]) for r in c],
                       columns=["seq", "created_utc_num", "score_num", "rejected"])
    ref.same(ingest.lenient_int(spark, sf01).toPandas(), exp, ["seq"])
    exp = pd.DataFrame([(r["seq"], r["subreddit"], ref.history_time(r["created_utc"])) for r in c if r["subreddit"] is not None],
                       columns=["seq", "subreddit", "created_ts"])
    ref.same(history.history_project(spark, sf01).toPandas(), exp, ["seq"])
    exp = pd.DataFrame([(r["seq"], ref.default_key(r["subreddit"]), r["author"] or "unknown",
                         "" if r["body"] is None else r["body"]) for r in c], columns=["seq", "subreddit", "author", "body"])
    ref.same(ingest.text_defaults(spark, sf01).toPandas(), exp, ["seq"])
    rejected = []
    for r in c:
        if ref.lenient(r["created_utc"])[1]:
            rejected.append((r["seq"], "infinite_created_utc"))
        elif ref.lenient(r["score"])[1]:
            rejected.append((r["seq"], "infinite_score"))
    ref.same(ingest.reject_malformed(spark, sf01).toPandas(), pd.DataFrame(rejected, columns=["seq", "reason"]), ["seq"])
    now = dt.datetime(2024, 2, 5, 12, 0, 0, 250000, tzinfo=dt.timezone.utc)
    recs = ingest.normalize_records(spark, sf01, now=now).toPandas()
    assert len(recs) + len(rejected) == len(c)
    assert set(recs.ingested_at) == {"2024-02-05T12:00:00.250000+00:00"}
    assert set(recs.ingested_epoch) == {int(now.timestamp())}
    assert recs.body.str.len().max() <= 500
    accepted = sorted(r["seq"] for r in c if not (ref.lenient(r["created_utc"])[1] or ref.lenient(r["score"])[1]))
    assert sorted(ingest.first_n_records(spark, sf01, n=100).toPandas().seq) == accepted[:100]
    with pytest.raises(ValueError):
        ingest.first_n_records(spark, sf01, n=-1)


def test_split_and_baselines(spark, sf01, tables):
    c = tables["comments"]
    ordered = sorted(c, key=lambda r: r["seq"])
    cut = int(len(c) * 0.75)
    labels = pd.DataFrame([(r["seq"], "history" if i < cut else "live") for i, r in enumerate(ordered)], columns=["seq", "slice"])
    ref.same(history.split_comment_log(spark, sf01).toPandas(), labels, ["seq"])
    counts = history.split_counts(spark, sf01).first()
    assert (counts.total_rows, counts.history_rows, counts.live_rows) == (len(c), cut, len(c) - cut)
    base = ref.baseline(ordered[:cut])
    ref.same(history.build_hourly_baseline(spark, sf01).toPandas(), base, ["subreddit"])
    ref.same(history.baseline_parquet_sink(spark, sf01).toPandas(), base, ["subreddit"])
    ref.same(history.baseline_scan(spark, sf01).toPandas(), base[["subreddit", "total_comments", "avg_comments_per_hour"]], ["subreddit"])
    ref.same(history.hourly_baseline(spark, sf01).toPandas(), ref.baseline(c), ["subreddit"])
    top = history.top_keys_by_volume(spark, sf01).toPandas()
    exp = base.assign(k=base.subreddit.map(lambda s: s.encode("utf-8"))).sort_values(["total_comments", "k"], ascending=[False, True]).head(20)
    assert list(top.subreddit) == list(exp.subreddit) and list(top["rank"]) == list(range(1, 21))
    live_rows = ordered[cut:]
    sent = sum(1 for r in live_rows if not (ref.lenient(r["created_utc"])[1] or ref.lenient(r["score"])[1]))
    got = ingest.ingest_counts(spark, sf01).first()
    assert (got.sent, got.skipped) == (sent, len(live_rows) - sent)


def test_message_jobs(spark, sf01, msgs, unique_msgs):
    exp = pd.DataFrame([(m[0], m[1], m[5], m[6], m[7]) for m in unique_msgs],
                       columns=["delivery_id", "position", "subreddit", "epoch", "reason"])
    ref.same(live.payload_defaults(spark, sf01).toPandas(), exp, ["delivery_id", "position"])
    dec = live.envelope_decode(spark, sf01).toPandas()
    errs = dec.set_index(["delivery_id", "position"]).error
    for m in unique_msgs:
        e = errs[(m[0], m[1])]
        assert (e if isinstance(e, str) else None) == (m[7] if m[7] in ("bad_base64", "bad_utf8") else None)
    win = pd.DataFrame([(m[0], m[1], m[5], math.floor(m[6] / 300) * 300) for m in unique_msgs if m[7] is None],
                       columns=["delivery_id", "position", "subreddit", "window_start"])
    ref.same(live.window_floor(spark, sf01).toPandas(), win, ["delivery_id", "position"])
    rej = pd.DataFrame([(m[0], m[1], m[7]) for m in unique_msgs if m[7] is not None], columns=["delivery_id", "position", "reason"])
    ref.same(live.stream_error_isolation(spark, sf01).toPandas().drop(columns=["data"]), rej, ["delivery_id", "position"])
    assert live.message_stream_scan(spark, sf01).count() == len(msgs)


def test_counters(spark, sf01, tables, msgs):
    exp = ref.counters(msgs)
    got = live.count_live_windows(spark, sf01).toPandas()
    ref.same(got, exp, ["subreddit", "window_start"])
    assert got.comment_count.sum() == sum(1 for m in msgs if m[7] is None)
    sw = live.stream_window_counts(spark, sf01).toPandas()
    assert len(sw) == len(exp)
    assert ((sw.window_end - sw.window_start) == pd.Timedelta(seconds=300)).all()
    versions = live.stream_counter_upsert(spark, sf01).toPandas()
    last = versions.sort_values("comment_count").groupby(["subreddit", "window_start"]).tail(1)
    ref.same(last[["subreddit", "window_start", "comment_count"]], exp[["subreddit", "window_start", "comment_count"]], ["subreddit", "window_start"])
    # exactly once: the copy from the earliest delivery per (shard, sequence number)
    best = {}
    for m in msgs:
        ident, order = (m[2], m[3]), (m[4], m[0], m[1])
        if ident not in best or order < best[ident][0]:
            best[ident] = (order, m)
    ref.same(live.count_live_windows_exactly_once(spark, sf01).toPandas(), ref.counters([v[1] for v in best.values()]),
             ["subreddit", "window_start"])


def test_counters_at_an_instant(spark, sf01, msgs):
    now = dt.datetime(2024, 2, 7, 3, 24, 59, tzinfo=dt.timezone.utc)
    upto = [m for m in msgs if m[4] <= now]
    c = ref.counters(upto)
    alive = c[c.expiry_time > now.timestamp()]
    ref.same(live.counter_ttl(spark, sf01, now=now).toPandas(), alive, ["subreddit", "window_start"])
    cw = math.floor(now.timestamp() / 300) * 300
    cur = alive[alive.window_start == cw][["subreddit", "window_start", "comment_count"]]
    ref.same(live.current_window_counts(spark, sf01, now=now).toPandas(), cur, ["subreddit"])


def test_trend_reports(spark, sf01, tables, msgs):
    base = ref.baseline(ref.history_slice(tables["comments"]))
    expected = []
    checked_single = False
    for r in tables["runs"]:
        ws = r["window_s"] or 300
        mt = 1000 if r["min_total"] is None else r["min_total"]
        th = 2.0 if r["threshold"] is None else r["threshold"]
        now_s = r["run_at"].timestamp()
        cw = math.floor(now_s / ws) * ws
        c = ref.counters([m for m in msgs if m[4] <= r["run_at"]], window_s=ws)
        c = c[(c.window_start == cw) & (c.expiry_time > now_s)]
        rep = ref.report(base, c, mt, th, ws)
        rep.insert(0, "run_id", r["run_id"])
        expected.append(rep)
        if len(rep) and not checked_single:
            got = serving.trend_report(spark, sf01, now=r["run_at"], min_total=mt, threshold=th, window_s=ws).toPandas()
            ref.same(got, rep.drop(columns=["run_id"]), ["subreddit"])
            checked_single = True
    assert checked_single
    expected = pd.concat([e for e in expected if len(e)])
    ref.same(serving.trend_reports_for_runs(spark, sf01).toPandas(), expected, ["run_id", "subreddit"])


def test_snapshot_matches_report(spark, sf01):
    report = serving.trend_report(spark, sf01).toPandas()
    snap = serving.merge_trend_snapshot(spark, sf01).first()
    assert snap.trending_count == int((report.status == "TRENDING").sum())
    assert snap.generated_at.endswith(" UTC") and snap.threshold == 2.0
    rows = serving.snapshot_json_scan(spark, sf01).toPandas()
    assert list(rows.position) == list(range(1, len(rows) + 1))
    ref.same(rows.drop(columns=["position"]), report, ["subreddit"])


def test_stream_scores_and_streaks(spark, sf01, tables, msgs):
    base = ref.baseline(ref.history_slice(tables["comments"]))
    got = serving.stream_trend_report(spark, sf01, min_total=50).toPandas()
    c = ref.counters(msgs)
    sup = base[base.total_comments >= 50]
    j = c.merge(sup, on="subreddit")
    assert len(got) == len(j)
    streaks = serving.trending_streaks(spark, sf01).toPandas()
    scored = serving.stream_trend_report(spark, sf01).toPandas()
    trending = scored[scored.status == "TRENDING"]
    assert streaks.windows.sum() == len(trending)
    assert (streaks.last_window - streaks.first_window == (streaks.windows - 1) * 300).all()


def test_audits(spark, sf01, tables, msgs):
    late = live.late_counter_revisions(spark, sf01).toPandas()
    for r in late.head(20).itertuples():
        mine = [m for m in msgs if m[7] is None and m[5] == r.subreddit and math.floor(m[6] / 300) * 300 == r.window_start]
        close = r.window_start + 300
        assert r.final == len(mine) and r.at_close == sum(1 for m in mine if m[4].timestamp() < close)
    metrics = live.stream_batch_metrics(spark, sf01).toPandas()
    assert (metrics.processed * metrics.copies).sum() == sum(1 for m in msgs if m[7] is None)
    red = live.redelivered_batches(spark, sf01).toPandas()
    ids = pd.Series([r["delivery_id"] for r in tables["deliveries"]]).value_counts()
    assert set(red.delivery_id) == set(ids[ids > 1].index)
    cov = serving.key_coverage(spark, sf01).toPandas()
    assert cov.live_messages.sum() == sum(1 for m in msgs if m[7] is None)
    prof = profiles.numeric_parse_profile(spark, sf01).toPandas()
    assert (prof.groupby("column").rows.sum() == len(tables["comments"])).all()
    audit = serving.key_variant_audit(spark, sf01).toPandas()
    assert (audit.groupby("folded").variant.nunique() >= 2).all()


def test_estimates_within_bounds(spark, sf01, tables, msgs):
    counts = pd.Series([r["subreddit"] for r in tables["comments"] if r["subreddit"] is not None]).value_counts()
    top = profiles.approx_top_keys_by_volume(spark, sf01).toPandas()
    n = counts.sum()
    for r in top.itertuples():
        assert counts[r.subreddit] <= r.est_count <= counts[r.subreddit] + 0.001 * n
    kth = counts.sort_values(ascending=False).iloc[19]
    assert all(counts[k] >= kth - 0.002 * n for k in top.subreddit)
    acc = [m for m in msgs if m[7] is None]
    by_window = {}
    for m in acc:
        by_window.setdefault(math.floor(m[6] / 300) * 300, set()).add(m[5])
    est = profiles.approx_distinct_live_keys(spark, sf01).toPandas().set_index("window_start").est_keys
    for w, keys in by_window.items():
        assert abs(est[w] - len(keys)) <= (0 if len(keys) <= 100 else 0.05 * len(keys))
    q = profiles.approx_baseline_quantiles(spark, sf01).toPandas()
    assert len(q) in (0, 3)


def test_uploads(spark, sf01, tables):
    typed = uploads.read_uploaded_csv(spark, sf01).toPandas()
    scan = uploads.csv_scan(spark, sf01).toPandas()
    assert len(typed) == len(scan) and typed.quarantine.isin([None, "field_count", "no_id", "bad_number"]).all()
    usable = typed[typed.quarantine.isna()].merge(scan, on=["file_id", "record_no"], suffixes=("", "_raw"))
    added = [{"seq": 0, "subreddit": r.subreddit, "created_utc": r.created_utc} for r in usable.itertuples()]
    exp = ref.baseline(ref.history_slice(tables["comments"]) + added)
    ref.same(uploads.merge_uploads_into_baseline(spark, sf01).toPandas(), exp, ["subreddit"])


def test_csv_sink_round_trip(spark, sf01, tables):
    back = {r["seq"]: r for r in (x.asDict() for x in history.csv_sink(spark, sf01).collect())}
    assert len(back) == len(tables["comments"])
    for r in tables["comments"]:
        b = back[r["seq"]]
        for k, v in r.items():
            assert b[k] == (None if v == "" else v), (r["seq"], k)


def test_parse_profile_examples(spark, sf01, tables):
    prof = profiles.numeric_parse_profile(spark, sf01).toPandas()
    outcome = {}
    for r in tables["comments"]:
        for col in ("created_utc", "score"):
            raw = r[col]
            v, inf = ref.lenient(raw)
            kind = "missing" if raw in (None, "") else "infinite" if inf else "number" if v is not None else "unreadable"
            outcome.setdefault((col, kind), set()).add(raw)
    assert set(zip(prof.column, prof.outcome)) == set(outcome)
    for r in prof.itertuples():
        ex = list(r.examples)
        assert 1 <= len(ex) <= 3 and len(set(ex)) == len(ex) or (r.outcome == "missing" and len(ex) <= 1)
        assert all(e in outcome[(r.column, r.outcome)] for e in ex)


def test_report_from_store_equals_report(spark, data_root):
    sf1 = os.path.join(data_root, "sf0.1")
    got = serving.trend_report_from_store(spark, sf1).toPandas()
    exp = serving.trend_report(spark, sf1).toPandas()
    ref.same(got, exp, ["subreddit"])


def test_upload_columns(spark, sf01):
    assert uploads.read_uploaded_csv(spark, sf01).columns == [
        "file_id", "record_no", "id", "subreddit", "body", "created_utc_num", "score_num", "quarantine"]


def test_published_messages_equal_canonical_records(spark, sf01, tables):
    now = dt.datetime(2024, 2, 5, 0, 0, 1, tzinfo=dt.timezone.utc)
    msgs = ingest.publish_live_messages(spark, sf01, now=now).toPandas()
    records = ingest.normalize_records(spark, sf01, now=now).toPandas().set_index("seq")
    ordered = sorted(tables["comments"], key=lambda r: r["seq"])
    live_rows = ordered[int(len(ordered) * 0.75):]
    accepted = [r["seq"] for r in live_rows if not (ref.lenient(r["created_utc"])[1] or ref.lenient(r["score"])[1])]
    assert sorted(msgs.seq) == sorted(accepted)
    for m in msgs.itertuples():
        value = json.loads(m.value)
        assert set(value) == {"subreddit", "body", "created_utc", "score", "author", "ingested_at", "ingested_epoch"}
        rec = records.loc[m.seq]
        for k, v in value.items():
            expected = rec[k]
            assert (v is None and pd.isna(expected)) or v == expected, (m.seq, k)
        key = value["subreddit"][:256]
        assert m.partition_key == (key if key else "default")
    capped = ingest.publish_live_messages(spark, sf01, now=now, n=10).toPandas()
    assert sorted(capped.seq) == sorted(accepted)[:10]


def test_publish_then_consume_round_trip(spark, sf01):
    """Messages the producer publishes decode, validate and count back to its records, except
    records whose key is blank: the producer strips it to the empty string and the consumer
    rejects empty keys."""
    from ratewatch.operators import counters as C
    from ratewatch.operators import messages as M
    from ratewatch.operators import ingest as I
    from ratewatch.plans.common import live_rows

    now = dt.datetime(2024, 2, 6, 10, 0, 0, 123456, tzinfo=dt.timezone.utc)
    msgs = I.publish_records(live_rows(spark, sf01), now)
    envelope = F.struct(
        F.struct(F.regexp_replace(F.base64(F.encode("value", "UTF-8")), "[\\r\\n]", "").alias("data"),
                 F.col("partition_key"), F.col("seq").cast("string").alias("sequence_number")).alias("kinesis"),
        F.lit("test").alias("event_source"),
    )
    deliveries = msgs.select(
        F.col("seq").alias("delivery_id"), F.lit("shard-0").alias("shard_id"),
        (F.lit(now).cast("timestamp") + F.expr("INTERVAL 1 SECOND")).alias("arrived_at"),
        F.array(envelope).alias("records"),
    )
    got = M.accepted_messages(deliveries).select(F.col("delivery_id").alias("seq"), "subreddit", "epoch")
    records = I.normalize_records(live_rows(spark, sf01), now)
    expected = records.where(F.col("subreddit") != "").select(
        "seq", "subreddit", F.col("ingested_epoch").cast("double").alias("epoch"))
    assert sorted(got.collect()) == sorted(expected.collect())
    rejected = M.checked_messages(deliveries).where(F.col("reason").isNotNull())
    assert {r.reason for r in rejected.collect()} <= {"bad_key"}
    assert rejected.count() == records.where(F.col("subreddit") == "").count()
    counts = C.window_counters(M.accepted_messages(deliveries))
    assert counts.agg(F.sum("comment_count")).first()[0] == expected.count()


def test_store_reports_at_an_instant(spark, sf01, tables):
    for r in tables["runs"][:6]:
        args = dict(now=r["run_at"], min_total=5, window_s=r["window_s"] or 300)
        ref.same(serving.trend_report_from_store(spark, sf01, **args).toPandas(),
                 serving.trend_report(spark, sf01, **args).toPandas(), ["subreddit"])


def test_watermarked_counts_never_exceed_unbounded(spark, sf01, msgs):
    got = live.stream_watermarked_counts(spark, sf01).toPandas()
    full = ref.counters(msgs).set_index(["subreddit", "window_start"]).comment_count
    for r in got.itertuples():
        key = (r.subreddit, int(pd.Timestamp(r.window_start).timestamp()))
        assert 1 <= r.comment_count <= full[key]
    assert ((got.window_end - got.window_start) == pd.Timedelta(seconds=300)).all()


def test_blank_key_losses(spark, sf01, tables):
    ordered = sorted(tables["comments"], key=lambda r: r["seq"])
    expected = {}
    for r in ordered[int(len(ordered) * 0.75):]:
        if ref.lenient(r["created_utc"])[1] or ref.lenient(r["score"])[1]:
            continue
        if ref.default_key(r["subreddit"]) == "":
            expected[r["subreddit"]] = expected.get(r["subreddit"], 0) + 1
    got = {r.raw_subreddit: r.records for r in ingest.blank_key_losses(spark, sf01).collect()}
    assert got == expected
