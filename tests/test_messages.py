"""Decoding and validation of messages; the payloads are made up for the test."""

from ratewatch.operators import messages as M
from tests.helpers import b64, deliveries_df, delivery

CASES = [
    (b64({"subreddit": "a", "ingested_epoch": 600}), ("a", 600.0, None)),
    (b64({"subreddit": "a", "ingested_epoch": 899.9}), ("a", 899.9, None)),
    (b64({}), ("unknown", 5000.25, None)),
    (b64({"subreddit": " Pad "}), (" Pad ", 5000.25, None)),
    (b64({"subreddit": "a", "ingested_epoch": None}), (None, None, "bad_epoch")),
    (b64({"subreddit": "a", "ingested_epoch": "600"}), (None, None, "bad_epoch")),
    (b64({"subreddit": "a", "ingested_epoch": True}), (None, None, "bad_epoch")),
    (b64('{"subreddit": "a", "ingested_epoch": 1e999}'), (None, None, "bad_epoch")),
    (b64('{"subreddit": "a", "ingested_epoch": NaN}'), (None, None, "bad_epoch")),
    (b64('{"subreddit": "a", "ingested_epoch": -Infinity}'), (None, None, "bad_epoch")),
    (b64('{"subreddit": "a, NaN", "ingested_epoch": 600, "score": NaN}'), ("a, NaN", 600.0, None)),
    (b64('{"subreddit": "\\" NaN :", "ingested_epoch": 600, "body": "Infinity \\\\", "score": [Infinity,-Infinity]}'), ('" NaN :', 600.0, None)),
    (b64("NaN"), (None, None, "not_object")),
    (b64('{"subreddit": -NaN}'), (None, None, "bad_json")),
    (b64('{"subreddit": 1NaN}'), (None, None, "bad_json")),
    (b64('{"body": "no end, NaN'), (None, None, "bad_json")),
    (b64({"subreddit": None, "ingested_epoch": 1}), (None, None, "bad_key")),
    (b64({"subreddit": "", "ingested_epoch": 1}), (None, None, "bad_key")),
    (b64({"subreddit": 5, "ingested_epoch": 1}), (None, None, "bad_key")),
    (b64({"subreddit": 5, "ingested_epoch": "x"}), (None, None, "bad_epoch")),
    (b64([1]), (None, None, "not_object")),
    (b64("42"), (None, None, "not_object")),
    (b64('"text"'), (None, None, "not_object")),
    (b64("null"), (None, None, "not_object")),
    (b64('{"subreddit": "a", '), (None, None, "bad_json")),
    (b64(""), (None, None, "bad_json")),
    (b64(b"\xff\xfe{}"), (None, None, "bad_utf8")),
    ("not base64!", (None, None, "bad_base64")),
    ("eyJhIjoxfQ", (None, None, "bad_base64")),
    (None, (None, None, "bad_base64")),
]


def test_validation_reasons_and_defaults(spark):
    d = deliveries_df(spark, [delivery(1, 5000.25, [c for c, _ in CASES])])
    got = {r.position: (r.subreddit, r.epoch, r.reason) for r in M.checked_messages(d).collect()}
    assert len(got) == len(CASES)
    for pos, (_, expected) in enumerate(CASES, start=1):
        assert got[pos] == expected, CASES[pos - 1]


def test_decode_reports_payload_or_error(spark):
    d = deliveries_df(spark, [delivery(1, 10, [b64({"a": 1}), "###", b64(b"\xc3")])])
    got = {r.position: (r.payload, r.error) for r in M.decode_messages(M.flatten_deliveries(d)).collect()}
    assert got == {1: ('{"a": 1}', None), 2: (None, "bad_base64"), 3: (None, "bad_utf8")}


def test_flatten_keeps_copies_and_positions(spark):
    row = delivery(7, 10, [b64({"subreddit": "a"}), b64({"subreddit": "b"})])
    d = deliveries_df(spark, [row, row])
    flat = M.flatten_deliveries(d)
    assert flat.count() == 4
    assert sorted(r.position for r in flat.collect()) == [1, 1, 2, 2]


def test_accepted_messages_get_windows(spark):
    datas = [b64({"subreddit": "a", "ingested_epoch": e}) for e in (600, 899, 899.9, 900, -1, 1e30)]
    d = deliveries_df(spark, [delivery(1, 10, datas)])
    got = {r.position: r.window_start for r in M.accepted_messages(d, 300).collect()}
    assert got == {1: 600, 2: 600, 3: 600, 4: 900, 5: -300}


def test_filter_on_reason_decodes_once(spark):
    d = deliveries_df(spark, [delivery(1, 10, [b64({"subreddit": "a"})])])
    plan = M.accepted_messages(d)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("unbase64") == 1
