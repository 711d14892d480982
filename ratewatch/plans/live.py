"""Live jobs: message decoding, the counting streams and views of the counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch import defaults, schemas
from ratewatch.operators import audits as A
from ratewatch.operators import counters as C
from ratewatch.operators import messages as M
from ratewatch.functions.windows import window_floor as floor_col
from ratewatch.plans.common import configure, deliveries, live_counters, log, one_per_message, report_instant
from ratewatch.functions.timefmt import LAST_SECOND
from ratewatch.session import new_workspace
from ratewatch.sources.tables import read_folder_stream, read_table_stream
from ratewatch.streaming import counting as S
from ratewatch.streaming import running_totals
from ratewatch.streaming.figures import BatchFigures, read_figures
from ratewatch.streaming.remembered import count_remembering, read_remembered
from ratewatch.streaming.sinks import run_until_done
from ratewatch.streaming.window_table import counters_at


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table_stream(spark, data_dir, "delivery_log")


def message_stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deliveries as a stream and flatten each into one row per message."""
    ws = new_workspace(spark, "messages")
    run_until_done(S.flattened_messages(_stream(spark, data_dir), f"{ws}/messages", f"{ws}/checkpoint"))
    return spark.read.schema(schemas.MESSAGES).parquet(f"{ws}/messages")


def envelope_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base64 data decoded to JSON text, or the reason it cannot be decoded."""
    decoded = M.decode_messages(M.flatten_deliveries(deliveries(spark, data_dir)))
    return one_per_message(decoded.select("delivery_id", "position", "payload", "error"))


def payload_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and ingestion epoch of every message (consumer defaults for absent fields) or the
    reason it is rejected."""
    checked = M.checked_messages(deliveries(spark, data_dir))
    return one_per_message(checked.select("delivery_id", "position", "subreddit", "epoch", "reason"))


def window_floor(spark: SparkSession, data_dir: str, window_s: int = defaults.WINDOW_S) -> DataFrame:
    """The tumbling window of every accepted message."""
    acc = M.accepted_messages(deliveries(spark, data_dir), window_s)
    return one_per_message(acc.select("delivery_id", "position", "subreddit", "window_start"))


def count_live_windows(spark: SparkSession, data_dir: str, window_s: int = defaults.WINDOW_S,
                       ttl_s: int = defaults.TTL_S) -> DataFrame:
    """Run the counting stream over the deliveries and return the latest counters."""
    ws = new_workspace(spark, "counters")
    with BatchFigures(spark, f"{ws}/figures") as figures:
        q = S.count_windows(_stream(spark, data_dir), f"{ws}/counters", f"{ws}/checkpoint", window_s, ttl_s)
        figures.wait_for(run_until_done(q))
    for batch in read_figures(spark, f"{ws}/figures").orderBy("batch_id").toLocalIterator():
        log.info("batch %d: %s", batch.batch_id, ", ".join(f"{name}={n}" for name, n in sorted(batch.figures.items())))
    return S.read_counters(spark, f"{ws}/counters")


def count_live_windows_exactly_once(spark: SparkSession, data_dir: str, window_s: int = defaults.WINDOW_S,
                                    ttl_s: int = defaults.TTL_S) -> DataFrame:
    """Counters where each stream message counts once, however often its batch was delivered."""
    ws = new_workspace(spark, "unique-messages")
    run_until_done(S.dedupe_messages(_stream(spark, data_dir), f"{ws}/messages", f"{ws}/checkpoint"))
    unique = S.read_unique_messages(spark, f"{ws}/messages")
    accepted = M.accepted_only(M.validate_messages(M.decode_messages(unique)))
    accepted = accepted.withColumn("window_start", floor_col(F.col("epoch"), window_s)).where(
        F.col("window_start").isNotNull()
    )
    return C.window_counters(accepted, ttl_s)


def count_resent_messages(spark: SparkSession, folder: str, remember_s: int = defaults.TTL_S,
                          window_s: int = defaults.WINDOW_S, ttl_s: int = defaults.TTL_S) -> DataFrame:
    """Counters over the delivery files in ``folder``, each message once though its batch may be sent
    again; a message is remembered for ``remember_s`` seconds after its last arrival."""
    configure(spark)
    ws = new_workspace(spark, "resent-messages")
    stream = read_folder_stream(spark, folder, "delivery_log", max_files_per_trigger=1)
    run_until_done(count_remembering(stream, f"{ws}/increments", f"{ws}/checkpoint", remember_s, window_s))
    return read_remembered(spark, f"{ws}/increments", ttl_s)


def archive_live_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message that counts, once, as a typed record that outlasts the live counters."""
    ws = new_workspace(spark, "message-archive")
    run_until_done(S.archive_messages(_stream(spark, data_dir), f"{ws}/messages", f"{ws}/checkpoint"))
    return spark.read.schema(schemas.ARCHIVE).parquet(f"{ws}/messages")


def stream_window_counts(spark: SparkSession, data_dir: str, window_s: int = defaults.WINDOW_S) -> DataFrame:
    """Counts per key and tumbling window over the stream, windows as UTC time ranges.

    Reads the counts from the state of the stream, where open windows can be seen at any moment."""
    ws = new_workspace(spark, "open-windows")
    run_until_done(S.count_windows(_stream(spark, data_dir), f"{ws}/counters", f"{ws}/checkpoint", window_s))
    counters = S.open_windows(spark, f"{ws}/checkpoint")

    def instant(seconds):  # null beyond the range of timestamps
        return F.when(F.abs(F.col("window_start")) < F.lit(LAST_SECOND), F.timestamp_seconds(seconds))

    return counters.select(
        "subreddit",
        instant(F.col("window_start")).alias("window_start"),
        instant(F.col("window_start") + F.lit(int(window_s))).alias("window_end"),
        "comment_count",
    )


def stream_counter_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every live counter as delivery rows are applied."""
    ws = new_workspace(spark, "counter-versions")
    run_until_done(running_totals.version_counters(_stream(spark, data_dir), f"{ws}/versions", f"{ws}/checkpoint"))
    return running_totals.read_counter_versions(spark, f"{ws}/versions")


def counter_ttl(spark: SparkSession, data_dir: str, now=None, window_s: int = defaults.WINDOW_S,
                ttl_s: int = defaults.TTL_S) -> DataFrame:
    """Counters still unexpired at ``now`` (default: the latest arrival), in all windows."""
    at = report_instant(deliveries(spark, data_dir), now)
    return counters_at(spark, live_counters(spark, data_dir, window_s), at, ttl_s=ttl_s)


def current_window_counts(spark: SparkSession, data_dir: str, now=None, window_s: int = defaults.WINDOW_S,
                          ttl_s: int = defaults.TTL_S) -> DataFrame:
    """Each key's count in the window holding ``now``, as the store holds it then."""
    at = report_instant(deliveries(spark, data_dir), now)
    current = C.current_window_start(at, window_s)
    return counters_at(spark, live_counters(spark, data_dir, window_s), at, current, ttl_s).drop("expiry_time")


def stream_late_data(spark: SparkSession, data_dir: str, window_s: int = defaults.WINDOW_S) -> DataFrame:
    """Accepted messages that arrived after their own window had closed."""
    return one_per_message(A.late_messages(M.accepted_messages(deliveries(spark, data_dir), window_s), window_s))


def stream_error_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the counting job cannot use, with the reason, set aside by a stream.

    The stream appends every rejected message, however late its delivery, and keeps no state;
    the copies of a repeated delivery are dropped when the messages are read."""
    ws = new_workspace(spark, "rejected")
    run_until_done(S.rejected_messages(_stream(spark, data_dir), f"{ws}/rejected", f"{ws}/checkpoint"))
    return S.read_rejected(spark, f"{ws}/rejected")


def stream_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies, messages and processed/counted messages of every delivered batch."""
    ws = new_workspace(spark, "batch-metrics")
    run_until_done(S.delivery_batch_metrics(_stream(spark, data_dir), f"{ws}/metrics", f"{ws}/checkpoint"))
    return S.read_batch_metrics(spark, f"{ws}/metrics")


def stream_watermarked_counts(spark: SparkSession, data_dir: str, lateness: str = "1 hour",
                              window_s: int = defaults.WINDOW_S) -> DataFrame:
    """Window counts with a watermark that drops messages arriving too late and bounds state."""
    ws = new_workspace(spark, "watermarked")
    q = S.count_windows_watermarked(_stream(spark, data_dir), f"{ws}/counts", f"{ws}/checkpoint", lateness, window_s)
    run_until_done(q)
    return S.read_windowed(spark, f"{ws}/counts")


def late_counter_revisions(spark: SparkSession, data_dir: str, window_s: int = defaults.WINDOW_S) -> DataFrame:
    """Counters that changed after their window closed."""
    accepted = M.accepted_messages(deliveries(spark, data_dir), window_s, positions=False)
    return A.late_counter_revisions(accepted, window_s)


def redelivered_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries recorded more than once and the extra counts they cause."""
    return A.redelivered_batches(deliveries(spark, data_dir))
