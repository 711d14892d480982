"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state, over the input
tables registered as views under their names. Tests compare each job with its statement.

The statements spell out the same rules as the DataFrame code, independently: lenient number
reading, text defaults, the ordered split, the hourly baseline, message decoding and
validation, window counters and the trend report with its reports. Unless a statement says
otherwise, reports use the defaults: now = latest arrival, window 300 s, expiry 3600 s,
minimum 1000 comments and threshold 2.0.
"""

# Leading/trailing white space as Python's str.strip() sees it.
_WS = r"[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]"
_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_INTEGER = r"[+-]?[0-9]{1,19}"
_BASE64 = r"([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _number(x: str) -> str:
    """Trimmed decimal text truncated toward zero as BIGINT, else NULL."""
    t = _strip(x)
    d = f"TRY_CAST({t} AS DOUBLE)"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{_INTEGER}') THEN TRY_CAST({t} AS BIGINT) "
        f"WHEN regexp_full_match({t}, '{_DECIMAL}') AND isfinite({d}) "
        f"AND {d} >= -9223372036854775808.0 AND {d} < 9223372036854775808.0 "
        f"THEN CAST(trunc({d}) AS BIGINT) END)"
    )


def _infinite(x: str) -> str:
    t = _strip(x)
    d = f"TRY_CAST({t} AS DOUBLE)"
    return (
        f"(coalesce(lower({t}) IN ('inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity'), false) "
        f"OR coalesce(regexp_full_match({t}, '{_DECIMAL}') AND ({d} IS NULL OR isinf({d})), false))"
    )


def _lenient(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL OR {x} = '' THEN 0 ELSE {_number(x)} END)"


def _rejected(row: str = "") -> str:
    p = f"{row}." if row else ""
    return f"({_infinite(p + 'created_utc')} OR {_infinite(p + 'score')})"


_HISTORY_SLICE = f"""
ordered AS (SELECT *, row_number() OVER (ORDER BY seq) AS pos, count(*) OVER () AS n FROM comment_log),
history AS (SELECT * FROM ordered WHERE pos <= CAST(floor(n * 0.75::DOUBLE) AS BIGINT)),
baseline AS (
  SELECT subreddit, count(*)::BIGINT AS total_comments, min(ts) AS earliest_ts, max(ts) AS latest_ts,
         (max(ts) - min(ts))::DOUBLE / 3600.0::DOUBLE AS hours_covered,
         count(*)::DOUBLE / ((max(ts) - min(ts))::DOUBLE / 3600.0::DOUBLE + 0.0001::DOUBLE) AS avg_comments_per_hour
  FROM (SELECT subreddit, {_number('created_utc')} AS ts FROM history WHERE subreddit IS NOT NULL)
  GROUP BY subreddit
)"""

_MESSAGES = f"""
flat AS (
  SELECT delivery_id, shard_id, arrived_at, unnest(range(1, len(records) + 1))::BIGINT AS position,
         unnest(records) AS rec
  FROM delivery_log
),
decoded AS (
  SELECT delivery_id, shard_id, arrived_at, position, rec.kinesis.data AS data,
         rec.kinesis.sequence_number AS sequence_number,
         coalesce(regexp_full_match(rec.kinesis.data, '{_BASE64}'), false) AS b64_ok
  FROM flat
),
payloads AS (
  SELECT *, CASE WHEN b64_ok THEN try(decode(from_base64(data))) END AS payload,
         CASE WHEN NOT b64_ok THEN 'bad_base64' WHEN try(decode(from_base64(data))) IS NULL THEN 'bad_utf8' END AS error
  FROM decoded
),
typed AS (
  SELECT *, coalesce(json_valid(payload), false) AS is_json,
         CASE WHEN json_valid(payload) THEN json_type(payload::JSON) END AS top_type,
         CASE WHEN json_valid(payload) THEN json_type(payload::JSON, '$.ingested_epoch') END AS epoch_type,
         CASE WHEN json_valid(payload) THEN json_type(payload::JSON, '$.subreddit') END AS key_type,
         CASE WHEN json_valid(payload) THEN TRY_CAST(payload::JSON ->> '$.ingested_epoch' AS DOUBLE) END AS epoch_value,
         CASE WHEN json_valid(payload) THEN payload::JSON ->> '$.subreddit' END AS key_value
  FROM payloads
),
checked AS (
  SELECT *,
    CASE WHEN error IS NOT NULL THEN error
         WHEN NOT is_json THEN 'bad_json'
         WHEN top_type <> 'OBJECT' THEN 'not_object'
         WHEN epoch_type IS NOT NULL AND NOT (epoch_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(epoch_value)) THEN 'bad_epoch'
         WHEN key_type IS NOT NULL AND NOT (key_type = 'VARCHAR' AND key_value <> '') THEN 'bad_key'
    END AS reason
  FROM typed
),
messages AS (
  SELECT delivery_id, shard_id, arrived_at, position, sequence_number, data, reason,
         CASE WHEN reason IS NULL THEN coalesce(key_value, 'unknown') END AS subreddit,
         CASE WHEN reason IS NULL THEN coalesce(epoch_value, epoch_us(arrived_at) / 1000000.0::DOUBLE) END AS epoch
  FROM checked
),
accepted AS (
  SELECT *, CAST(floor(epoch / 300.0::DOUBLE) * 300 AS BIGINT) AS window_start FROM messages WHERE reason IS NULL
)"""

_UNIQUE = """
unique_deliveries AS (SELECT DISTINCT ON (delivery_id) * FROM delivery_log)"""

_NOW = "(SELECT max(arrived_at) FROM delivery_log)"

_CURRENT = f"""
current_counts AS (
  SELECT subreddit, window_start, count(*)::BIGINT AS comment_count,
         CAST(floor(max(epoch_us(arrived_at)) / 1000000.0::DOUBLE) AS BIGINT) + 3600 AS expiry_time
  FROM accepted
  WHERE arrived_at <= {_NOW}
    AND window_start = CAST(floor((epoch_us({_NOW}) / 1000000.0::DOUBLE) / 300.0::DOUBLE) * 300 AS BIGINT)
  GROUP BY subreddit, window_start
),
live AS (
  SELECT subreddit, window_start, comment_count FROM current_counts
  WHERE expiry_time::DOUBLE > epoch_us({_NOW}) / 1000000.0::DOUBLE
),
supported AS (SELECT subreddit, total_comments, avg_comments_per_hour FROM baseline WHERE total_comments >= 1000),
results AS (
  SELECT s.subreddit, l.comment_count AS current_5min,
         l.comment_count * (3600.0::DOUBLE / 300.0::DOUBLE) AS current_per_hour,
         s.avg_comments_per_hour AS baseline_per_hour,
         CASE WHEN s.avg_comments_per_hour > 0 THEN l.comment_count * (3600.0::DOUBLE / 300.0::DOUBLE) / s.avg_comments_per_hour
              ELSE 0.0::DOUBLE END AS ratio
  FROM supported s JOIN live l ON s.subreddit = l.subreddit
  WHERE l.comment_count >= 1
),
report AS (
  SELECT *, CASE WHEN ratio >= 2.0 THEN 'TRENDING' ELSE 'NORMAL' END AS status FROM results
)"""

HISTORY_PROJECT_SQL = f"""
SELECT seq, subreddit, {_number('created_utc')} AS created_ts FROM comment_log WHERE subreddit IS NOT NULL
"""

LENIENT_INT_SQL = f"""
SELECT seq, {_lenient('created_utc')} AS created_utc_num, {_lenient('score')} AS score_num,
       {_rejected()} AS rejected
FROM comment_log
"""

TEXT_DEFAULTS_SQL = f"""
SELECT seq,
       {_strip("CASE WHEN subreddit IS NULL OR subreddit = '' THEN 'unknown' ELSE subreddit END")} AS subreddit,
       CASE WHEN author IS NULL OR author = '' THEN 'unknown' ELSE author END AS author,
       coalesce(body, '') AS body
FROM comment_log
"""

REJECT_MALFORMED_SQL = f"""
SELECT seq, CASE WHEN {_infinite('created_utc')} THEN 'infinite_created_utc' ELSE 'infinite_score' END AS reason
FROM comment_log WHERE {_rejected()}
"""

FIRST_N_RECORDS_SQL = f"""
SELECT seq, {_strip("CASE WHEN subreddit IS NULL OR subreddit = '' THEN 'unknown' ELSE subreddit END")} AS subreddit
FROM comment_log WHERE NOT {_rejected()}
"""

KEY_ACTIVITY_STATS_SQL = f"""
SELECT subreddit, count(*)::BIGINT AS total_comments, min(ts) AS earliest_ts, max(ts) AS latest_ts
FROM (SELECT subreddit, {_number('created_utc')} AS ts FROM comment_log WHERE subreddit IS NOT NULL)
GROUP BY subreddit
"""

HOURLY_BASELINE_SQL = f"""
SELECT subreddit, count(*)::BIGINT AS total_comments, min(ts) AS earliest_ts, max(ts) AS latest_ts,
       (max(ts) - min(ts))::DOUBLE / 3600.0::DOUBLE AS hours_covered,
       count(*)::DOUBLE / ((max(ts) - min(ts))::DOUBLE / 3600.0::DOUBLE + 0.0001::DOUBLE) AS avg_comments_per_hour
FROM (SELECT subreddit, {_number('created_utc')} AS ts FROM comment_log WHERE subreddit IS NOT NULL)
GROUP BY subreddit
"""

SPLIT_COUNTS_SQL = """
SELECT count(*)::BIGINT AS total_rows, CAST(floor(count(*) * 0.75::DOUBLE) AS BIGINT) AS history_rows,
       (count(*) - CAST(floor(count(*) * 0.75::DOUBLE) AS BIGINT))::BIGINT AS live_rows
FROM comment_log
"""

SPLIT_COMMENT_LOG_SQL = f"""
WITH {_HISTORY_SLICE}
SELECT seq, CASE WHEN pos <= CAST(floor(n * 0.75::DOUBLE) AS BIGINT) THEN 'history' ELSE 'live' END AS slice
FROM ordered
"""

BUILD_HOURLY_BASELINE_SQL = f"""
WITH {_HISTORY_SLICE}
SELECT * FROM baseline
"""

BASELINE_SCAN_SQL = f"""
WITH {_HISTORY_SLICE}
SELECT subreddit, total_comments, avg_comments_per_hour FROM baseline
"""

MIN_SUPPORT_FILTER_SQL = f"""
WITH {_HISTORY_SLICE}
SELECT subreddit, total_comments, avg_comments_per_hour FROM baseline WHERE total_comments >= 1000
"""

TOP_KEYS_BY_VOLUME_SQL = f"""
WITH {_HISTORY_SLICE}
SELECT CAST(row_number() OVER (ORDER BY total_comments DESC, encode(subreddit) ASC) AS INTEGER) AS rank,
       subreddit, total_comments, avg_comments_per_hour
FROM baseline ORDER BY total_comments DESC, encode(subreddit) ASC LIMIT 20
"""

INGEST_COUNTS_SQL = f"""
WITH {_HISTORY_SLICE}
SELECT count(*) FILTER (WHERE NOT {_rejected('o')})::BIGINT AS sent,
       count(*) FILTER (WHERE {_rejected('o')})::BIGINT AS skipped
FROM ordered o WHERE pos > CAST(floor(n * 0.75::DOUBLE) AS BIGINT)
"""

MESSAGE_STREAM_SCAN_SQL = """
SELECT delivery_id, shard_id, arrived_at, position, rec.kinesis.partition_key AS partition_key,
       rec.kinesis.sequence_number AS sequence_number, rec.kinesis.data AS data
FROM (SELECT delivery_id, shard_id, arrived_at, unnest(range(1, len(records) + 1))::BIGINT AS position,
             unnest(records) AS rec FROM delivery_log)
"""

ENVELOPE_DECODE_SQL = f"""
WITH {_MESSAGES.replace('FROM delivery_log', 'FROM unique_deliveries')}
SELECT delivery_id, position, payload, error FROM payloads
""".replace("WITH \nflat", "WITH " + _UNIQUE.strip() + ",\nflat")

PAYLOAD_DEFAULTS_SQL = f"""
WITH {_MESSAGES.replace('FROM delivery_log', 'FROM unique_deliveries')}
SELECT delivery_id, position, subreddit, epoch, reason FROM messages
""".replace("WITH \nflat", "WITH " + _UNIQUE.strip() + ",\nflat")

WINDOW_FLOOR_SQL = f"""
WITH {_MESSAGES.replace('FROM delivery_log', 'FROM unique_deliveries')}
SELECT delivery_id, position, subreddit, window_start FROM accepted
""".replace("WITH \nflat", "WITH " + _UNIQUE.strip() + ",\nflat")

STREAM_ERROR_ISOLATION_SQL = f"""
WITH {_MESSAGES.replace('FROM delivery_log', 'FROM unique_deliveries')}
SELECT delivery_id, position, reason, data FROM messages WHERE reason IS NOT NULL
""".replace("WITH \nflat", "WITH " + _UNIQUE.strip() + ",\nflat")

STREAM_LATE_DATA_SQL = f"""
WITH {_MESSAGES.replace('FROM delivery_log', 'FROM unique_deliveries')},
late AS (
  SELECT delivery_id, position, subreddit, window_start,
         CAST(floor((epoch_us(arrived_at) / 1000000.0::DOUBLE) / 300.0::DOUBLE) * 300 AS BIGINT) AS arrival_window
  FROM accepted
)
SELECT delivery_id, position, subreddit, window_start, arrival_window,
       ((arrival_window - window_start) // 300)::BIGINT AS windows_late
FROM late WHERE window_start < arrival_window
""".replace("WITH \nflat", "WITH " + _UNIQUE.strip() + ",\nflat")

COUNT_LIVE_WINDOWS_SQL = f"""
WITH {_MESSAGES}
SELECT subreddit, window_start, count(*)::BIGINT AS comment_count,
       CAST(floor(max(epoch_us(arrived_at)) / 1000000.0::DOUBLE) AS BIGINT) + 3600 AS expiry_time
FROM accepted GROUP BY subreddit, window_start
"""

STREAM_WINDOW_COUNTS_SQL = f"""
WITH {_MESSAGES}
SELECT subreddit, make_timestamp(window_start * 1000000) AS window_start,
       make_timestamp((window_start + 300) * 1000000) AS window_end, count(*)::BIGINT AS comment_count
FROM accepted GROUP BY subreddit, window_start
"""

COUNTER_TTL_SQL = f"""
WITH {_MESSAGES},
counters AS (
  SELECT subreddit, window_start, count(*)::BIGINT AS comment_count,
         CAST(floor(max(epoch_us(arrived_at)) / 1000000.0::DOUBLE) AS BIGINT) + 3600 AS expiry_time
  FROM accepted WHERE arrived_at <= {_NOW} GROUP BY subreddit, window_start
)
SELECT * FROM counters WHERE expiry_time::DOUBLE > epoch_us({_NOW}) / 1000000.0::DOUBLE
"""

LATE_COUNTER_REVISIONS_SQL = f"""
WITH {_MESSAGES},
c AS (
  SELECT subreddit, window_start,
         count(*) FILTER (WHERE epoch_us(arrived_at) < (window_start + 300) * 1000000)::BIGINT AS at_close,
         count(*)::BIGINT AS final, max(arrived_at) AS last_change
  FROM accepted GROUP BY subreddit, window_start
)
SELECT * FROM c WHERE final > at_close
"""

CURRENT_WINDOW_COUNTS_SQL = f"""
WITH {_HISTORY_SLICE}, {_MESSAGES.strip()}, {_CURRENT.strip()}
SELECT subreddit, window_start, comment_count FROM live
"""

TREND_REPORT_SQL = f"""
WITH {_HISTORY_SLICE}, {_MESSAGES.strip()}, {_CURRENT.strip()}
SELECT subreddit, current_5min, current_per_hour, baseline_per_hour, ratio, status FROM report
"""

BASELINE_LIVE_JOIN_SQL = f"""
WITH {_HISTORY_SLICE}, {_MESSAGES.strip()}, {_CURRENT.strip()}
SELECT s.subreddit, s.total_comments, s.avg_comments_per_hour, l.comment_count AS current_5min
FROM supported s JOIN live l ON s.subreddit = l.subreddit WHERE l.comment_count >= 1
"""

TRENDING_FILTER_SQL = TREND_REPORT_SQL.replace("FROM report\n", "FROM report WHERE status = 'TRENDING'\n")

RANK_BY_RATIO_SQL = f"""
WITH {_HISTORY_SLICE}, {_MESSAGES.strip()}, {_CURRENT.strip()}
SELECT CAST(row_number() OVER (ORDER BY ratio DESC, encode(subreddit) ASC) AS INTEGER) AS rank, subreddit, ratio, status
FROM report
"""

TRENDING_TABLE_SQL = f"""
WITH {_HISTORY_SLICE}, {_MESSAGES.strip()}, {_CURRENT.strip()}
SELECT CAST(row_number() OVER (ORDER BY ratio DESC, encode(subreddit) ASC) AS INTEGER) AS rank, subreddit,
       current_per_hour, baseline_per_hour, ratio
FROM report WHERE status = 'TRENDING'
"""

TOP_RATIOS_SQL = f"""
WITH {_HISTORY_SLICE}, {_MESSAGES.strip()}, {_CURRENT.strip()}
SELECT CAST(row_number() OVER (ORDER BY ratio DESC, encode(subreddit) ASC) AS INTEGER) AS rank, subreddit, ratio, status,
       current_per_hour, baseline_per_hour
FROM report ORDER BY ratio DESC, encode(subreddit) ASC LIMIT 15
"""

RATE_COMPARISON_SQL = f"""
WITH {_HISTORY_SLICE}, {_MESSAGES.strip()}, {_CURRENT.strip()},
top AS (
  SELECT CAST(row_number() OVER (ORDER BY ratio DESC, encode(subreddit) ASC) AS INTEGER) AS rank, *
  FROM report ORDER BY ratio DESC, encode(subreddit) ASC LIMIT 15
)
SELECT rank, subreddit, 'current_per_hour' AS series, current_per_hour AS per_hour FROM top
UNION ALL
SELECT rank, subreddit, 'baseline_per_hour' AS series, baseline_per_hour AS per_hour FROM top
"""

STATUS_DISTRIBUTION_SQL = f"""
WITH {_HISTORY_SLICE}, {_MESSAGES.strip()}, {_CURRENT.strip()}
SELECT status, count(*)::BIGINT AS keys FROM report GROUP BY status
"""

TREND_SUMMARY_SQL = f"""
WITH {_HISTORY_SLICE}, {_MESSAGES.strip()}, {_CURRENT.strip()}
SELECT (SELECT count(*) FROM supported)::BIGINT AS historical_subreddits,
       (SELECT count(*) FROM live)::BIGINT AS live_subreddits,
       (SELECT count(*) FROM report WHERE status = 'NORMAL')::BIGINT AS normal_count,
       (SELECT count(*) FROM report WHERE status = 'TRENDING')::BIGINT AS trending_count
"""

TREND_LEVEL_SQL = f"""
WITH {_HISTORY_SLICE}, {_MESSAGES.strip()}, {_CURRENT.strip()},
t AS (SELECT count(*) FILTER (WHERE status = 'TRENDING')::BIGINT AS trending_count FROM report)
SELECT trending_count, CASE WHEN trending_count < 5 THEN 'green' WHEN trending_count < 10 THEN 'yellow' ELSE 'red' END AS level
FROM t
"""

KEY_COVERAGE_SQL = f"""
WITH {_HISTORY_SLICE}, {_MESSAGES.strip()},
live_keys AS (SELECT subreddit, count(*)::BIGINT AS live_messages FROM messages WHERE reason IS NULL GROUP BY subreddit)
SELECT coalesce(b.subreddit, l.subreddit) AS subreddit, coalesce(b.total_comments, 0)::BIGINT AS history_total,
       coalesce(l.live_messages, 0)::BIGINT AS live_messages,
       CASE WHEN b.subreddit IS NOT NULL AND l.subreddit IS NOT NULL THEN 'both'
            WHEN b.subreddit IS NOT NULL THEN 'history_only' ELSE 'live_only' END AS side
FROM baseline b FULL OUTER JOIN live_keys l ON b.subreddit = l.subreddit
"""

REDELIVERED_BATCHES_SQL = f"""
WITH {_MESSAGES},
per AS (
  SELECT delivery_id, count(*) FILTER (WHERE reason IS NULL) AS accepted_all FROM messages GROUP BY delivery_id
),
copies AS (
  SELECT delivery_id, min(shard_id) AS shard_id, count(*) AS copies, max(len(records)) AS messages
  FROM delivery_log GROUP BY delivery_id
)
SELECT c.delivery_id, c.shard_id, c.copies::BIGINT AS copies, c.messages::BIGINT AS messages,
       ((c.copies - 1) * (coalesce(p.accepted_all, 0) // c.copies))::BIGINT AS extra_counted
FROM copies c LEFT JOIN per p ON c.delivery_id = p.delivery_id WHERE c.copies > 1
"""

STREAM_BATCH_METRICS_SQL = f"""
WITH {_MESSAGES},
per AS (
  SELECT delivery_id, count(*) FILTER (WHERE reason IS NULL) AS accepted_all FROM messages GROUP BY delivery_id
),
copies AS (SELECT delivery_id, count(*) AS copies, max(len(records)) AS messages FROM delivery_log GROUP BY delivery_id)
SELECT c.delivery_id, c.copies::BIGINT AS copies, c.messages::BIGINT AS messages,
       (coalesce(p.accepted_all, 0) // c.copies)::BIGINT AS processed,
       (coalesce(p.accepted_all, 0) // c.copies)::BIGINT AS comments_counted
FROM copies c LEFT JOIN per p ON c.delivery_id = p.delivery_id
"""

COUNT_LIVE_WINDOWS_EXACTLY_ONCE_SQL = f"""
WITH {_MESSAGES},
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY shard_id, sequence_number ORDER BY arrived_at, delivery_id, position) AS rn
    FROM messages
  ) WHERE rn = 1
)
SELECT subreddit, CAST(floor(epoch / 300.0::DOUBLE) * 300 AS BIGINT) AS window_start, count(*)::BIGINT AS comment_count,
       CAST(floor(max(epoch_us(arrived_at)) / 1000000.0::DOUBLE) AS BIGINT) + 3600 AS expiry_time
FROM firsts WHERE reason IS NULL GROUP BY 1, 2
"""

TREND_REPORTS_FOR_RUNS_SQL = f"""
WITH {_HISTORY_SLICE}, {_MESSAGES.strip()},
runs AS (
  SELECT run_id, run_at, coalesce(min_total, 1000) AS min_total, coalesce(threshold, 2.0)::DOUBLE AS threshold,
         coalesce(window_s, 300) AS window_s, epoch_us(run_at) / 1000000.0::DOUBLE AS now_s
  FROM report_runs
),
run_windows AS (SELECT *, CAST(floor(now_s / window_s::DOUBLE) * window_s AS BIGINT) AS run_window FROM runs),
counts AS (
  SELECT r.run_id, m.subreddit, count(*)::BIGINT AS current_5min, max(m.arrived_at) AS last_arrival
  FROM run_windows r JOIN messages m
    ON m.reason IS NULL AND m.arrived_at <= r.run_at
   AND CAST(floor(m.epoch / r.window_s::DOUBLE) * r.window_s AS BIGINT) = r.run_window
  GROUP BY r.run_id, m.subreddit
),
scored AS (
  SELECT c.run_id, c.subreddit, c.current_5min,
         c.current_5min * (3600.0::DOUBLE / r.window_s::DOUBLE) AS current_per_hour,
         b.avg_comments_per_hour AS baseline_per_hour, r.threshold
  FROM counts c JOIN run_windows r ON c.run_id = r.run_id JOIN baseline b ON b.subreddit = c.subreddit
  WHERE b.total_comments >= r.min_total
    AND (CAST(floor(epoch_us(c.last_arrival) / 1000000.0::DOUBLE) AS BIGINT) + 3600)::DOUBLE > r.now_s
)
SELECT run_id, subreddit, current_5min, current_per_hour, baseline_per_hour,
       CASE WHEN baseline_per_hour > 0 THEN current_per_hour / baseline_per_hour ELSE 0.0::DOUBLE END AS ratio,
       CASE WHEN (CASE WHEN baseline_per_hour > 0 THEN current_per_hour / baseline_per_hour ELSE 0.0::DOUBLE END) >= threshold
            THEN 'TRENDING' ELSE 'NORMAL' END AS status
FROM scored
"""

_WINDOW_SCORES = f"""
counters AS (
  SELECT subreddit, window_start, count(*)::BIGINT AS comment_count FROM accepted GROUP BY subreddit, window_start
),
window_scores AS (
  SELECT c.subreddit, c.window_start, c.comment_count AS current_5min,
         c.comment_count * (3600.0::DOUBLE / 300.0::DOUBLE) AS current_per_hour,
         b.avg_comments_per_hour AS baseline_per_hour,
         CASE WHEN b.avg_comments_per_hour > 0 THEN c.comment_count * (3600.0::DOUBLE / 300.0::DOUBLE) / b.avg_comments_per_hour
              ELSE 0.0::DOUBLE END AS ratio
  FROM counters c JOIN baseline b ON b.subreddit = c.subreddit
  WHERE b.total_comments >= 1000
)"""

STREAM_TREND_REPORT_SQL = f"""
WITH {_HISTORY_SLICE}, {_MESSAGES.strip()}, {_WINDOW_SCORES.strip()}
SELECT subreddit, window_start, current_5min, current_per_hour, baseline_per_hour, ratio,
       CASE WHEN ratio >= 2.0 THEN 'TRENDING' ELSE 'NORMAL' END AS status
FROM window_scores
"""

TRENDING_STREAKS_SQL = f"""
WITH {_HISTORY_SLICE}, {_MESSAGES.strip()}, {_WINDOW_SCORES.strip()},
islands AS (
  SELECT subreddit, window_start, ratio,
         window_start // 300 - row_number() OVER (PARTITION BY subreddit ORDER BY window_start) AS island
  FROM window_scores WHERE ratio >= 2.0
)
SELECT subreddit, min(window_start) AS first_window, max(window_start) AS last_window, count(*)::BIGINT AS windows,
       max(ratio) AS peak_ratio
FROM islands GROUP BY subreddit, island
"""

KEY_VARIANT_AUDIT_SQL = f"""
WITH {_MESSAGES},
keyed AS (
  SELECT subreddit, 'history' AS source FROM comment_log WHERE subreddit IS NOT NULL
  UNION ALL
  SELECT subreddit, 'live' AS source FROM messages WHERE reason IS NULL
),
per_source AS (
  SELECT subreddit AS variant, source, count(*)::BIGINT AS occurrences, lower({_strip('subreddit')}) AS folded
  FROM keyed GROUP BY subreddit, source
),
grouped AS (SELECT folded FROM per_source WHERE folded <> '' GROUP BY folded HAVING count(DISTINCT variant) >= 2)
SELECT p.folded, p.variant, p.source, p.occurrences FROM per_source p JOIN grouped g ON p.folded = g.folded
"""

STREAM_COUNTER_UPSERT_SQL = f"""
WITH {_MESSAGES},
copies AS (SELECT delivery_id, count(*) AS copies FROM delivery_log GROUP BY delivery_id),
per_delivery AS (
  SELECT a.delivery_id, a.arrived_at, a.subreddit, a.window_start, count(*) // c.copies AS added, c.copies
  FROM accepted a JOIN copies c ON a.delivery_id = c.delivery_id
  GROUP BY a.delivery_id, a.arrived_at, a.subreddit, a.window_start, c.copies
),
applied AS (SELECT *, unnest(range(1, copies + 1))::INTEGER AS copy FROM per_delivery)
SELECT delivery_id, copy, subreddit, window_start,
       sum(added) OVER (PARTITION BY subreddit, window_start ORDER BY arrived_at, delivery_id, copy
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS comment_count,
       CAST(floor(epoch_us(arrived_at) / 1000000.0::DOUBLE) AS BIGINT) + 3600 AS expiry_time
FROM applied
"""

APPROX_WINDOW_HEAVY_HITTERS_SQL = f"""
WITH {_MESSAGES},
c AS (SELECT window_start, subreddit, count(*)::BIGINT AS est_count FROM accepted GROUP BY window_start, subreddit),
t AS (SELECT window_start, sum(est_count) AS total FROM c GROUP BY window_start)
SELECT c.window_start, c.subreddit, c.est_count FROM c JOIN t ON c.window_start = t.window_start
WHERE c.est_count::DOUBLE >= 0.05::DOUBLE * t.total::DOUBLE
"""

BLANK_KEY_LOSSES_SQL = f"""
WITH {_HISTORY_SLICE}
SELECT subreddit AS raw_subreddit, count(*)::BIGINT AS records
FROM ordered o
WHERE pos > CAST(floor(n * 0.75::DOUBLE) AS BIGINT) AND NOT {_rejected('o')}
  AND {_strip("CASE WHEN subreddit IS NULL OR subreddit = '' THEN 'unknown' ELSE subreddit END")} = ''
GROUP BY subreddit
"""

BY_QUERY = {
    "blank_key_losses": BLANK_KEY_LOSSES_SQL,
    "stream_trend_report": STREAM_TREND_REPORT_SQL,
    "trending_streaks": TRENDING_STREAKS_SQL,
    "key_variant_audit": KEY_VARIANT_AUDIT_SQL,
    "stream_counter_upsert": STREAM_COUNTER_UPSERT_SQL,
    "approx_window_heavy_hitters": APPROX_WINDOW_HEAVY_HITTERS_SQL,
    "history_project": HISTORY_PROJECT_SQL,
    "lenient_int": LENIENT_INT_SQL,
    "text_defaults": TEXT_DEFAULTS_SQL,
    "reject_malformed": REJECT_MALFORMED_SQL,
    "first_n_records": FIRST_N_RECORDS_SQL,
    "key_activity_stats": KEY_ACTIVITY_STATS_SQL,
    "hourly_baseline": HOURLY_BASELINE_SQL,
    "split_counts": SPLIT_COUNTS_SQL,
    "split_comment_log": SPLIT_COMMENT_LOG_SQL,
    "build_hourly_baseline": BUILD_HOURLY_BASELINE_SQL,
    "baseline_parquet_sink": BUILD_HOURLY_BASELINE_SQL,
    "baseline_scan": BASELINE_SCAN_SQL,
    "min_support_filter": MIN_SUPPORT_FILTER_SQL,
    "top_keys_by_volume": TOP_KEYS_BY_VOLUME_SQL,
    "ingest_counts": INGEST_COUNTS_SQL,
    "message_stream_scan": MESSAGE_STREAM_SCAN_SQL,
    "envelope_decode": ENVELOPE_DECODE_SQL,
    "payload_defaults": PAYLOAD_DEFAULTS_SQL,
    "window_floor": WINDOW_FLOOR_SQL,
    "stream_error_isolation": STREAM_ERROR_ISOLATION_SQL,
    "stream_late_data": STREAM_LATE_DATA_SQL,
    "count_live_windows": COUNT_LIVE_WINDOWS_SQL,
    "stream_window_counts": STREAM_WINDOW_COUNTS_SQL,
    "counter_ttl": COUNTER_TTL_SQL,
    "late_counter_revisions": LATE_COUNTER_REVISIONS_SQL,
    "current_window_counts": CURRENT_WINDOW_COUNTS_SQL,
    "trend_report": TREND_REPORT_SQL,
    "baseline_live_join": BASELINE_LIVE_JOIN_SQL,
    "trending_filter": TRENDING_FILTER_SQL,
    "rank_by_ratio": RANK_BY_RATIO_SQL,
    "trending_table": TRENDING_TABLE_SQL,
    "top_ratios": TOP_RATIOS_SQL,
    "rate_comparison": RATE_COMPARISON_SQL,
    "status_distribution": STATUS_DISTRIBUTION_SQL,
    "trend_summary": TREND_SUMMARY_SQL,
    "trend_level": TREND_LEVEL_SQL,
    "key_coverage": KEY_COVERAGE_SQL,
    "redelivered_batches": REDELIVERED_BATCHES_SQL,
    "stream_batch_metrics": STREAM_BATCH_METRICS_SQL,
    "count_live_windows_exactly_once": COUNT_LIVE_WINDOWS_EXACTLY_ONCE_SQL,
    "trend_reports_for_runs": TREND_REPORTS_FOR_RUNS_SQL,
}
