"""From delivered batches to validated, windowed messages (batch or stream)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewatch import defaults
from ratewatch.functions import messages as M
from ratewatch.functions.timefmt import epoch_seconds
from ratewatch.functions.windows import window_floor

FENCE = "_fence"


def flatten_deliveries(deliveries: DataFrame, keep_empty: bool = False, positions: bool = True) -> DataFrame:
    """One row per element of ``records`` per delivery row, with its 1-based position.

    A batch recorded twice yields its messages twice; nothing is decoded here. With
    ``keep_empty`` a delivery without messages yields one row with null position. Consumers
    that only aggregate pass ``positions=False`` (position is then null): a plain explode lets
    the scan read just the record fields that are used."""
    if positions:
        explode = F.posexplode_outer if keep_empty else F.posexplode
        exploded = deliveries.select("delivery_id", "shard_id", "arrived_at", explode("records").alias("pos", "rec"))
        position = (F.col("pos") + 1).cast("bigint")
    else:
        explode = F.explode_outer if keep_empty else F.explode
        exploded = deliveries.select("delivery_id", "shard_id", "arrived_at", explode("records").alias("rec"))
        position = F.lit(None).cast("bigint")
    return exploded.select(
        "delivery_id", "shard_id", "arrived_at",
        position.alias("position"),
        F.col("rec.kinesis.partition_key").alias("partition_key"),
        F.col("rec.kinesis.sequence_number").alias("sequence_number"),
        F.col("rec.kinesis.data").alias("data"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Adds ``payload`` (decoded JSON text or null) and ``error`` (bad_base64 / bad_utf8)."""
    staged = messages.withColumn(
        "_text", F.when(M.base64_ok(F.col("data")), F.unbase64("data").cast("string"))
    ).withColumn("_utf8", F.is_valid_utf8("_text"))
    return staged.withColumn(
        "error",
        F.when(F.col("_text").isNull(), F.lit(M.BAD_BASE64)).when(~F.col("_utf8"), F.lit(M.BAD_UTF8)),
    ).withColumn("payload", F.when(F.col("_utf8"), F.col("_text"))).drop("_text", "_utf8")


def validate_messages(decoded: DataFrame) -> DataFrame:
    """Adds ``reason`` (null when accepted), ``subreddit`` and ``epoch`` (double seconds)."""
    parsed = decoded.withColumn("_v", M.parse_payload(F.col("payload")))
    parsed = parsed.withColumn("_ev", F.try_variant_get("_v", "$.ingested_epoch", "variant")).withColumn(
        "_kv", F.try_variant_get("_v", "$.subreddit", "variant")
    )
    epoch_num = F.try_variant_get("_v", "$.ingested_epoch", "double")
    key_str = F.try_variant_get("_v", "$.subreddit", "string")
    parsed = parsed.withColumn("_en", epoch_num).withColumn("_ks", key_str)
    epoch_ok = F.col("_ev").isNull() | M.is_finite_number(F.col("_ev"), F.col("_en"))
    key_ok = F.col("_kv").isNull() | M.is_nonempty_string(F.col("_kv"), F.col("_ks"))
    is_object = M.is_json_object(F.col("payload"))
    reason = (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(F.col("_v").isNull(), F.lit(M.BAD_JSON))
        .when(~is_object, F.lit(M.NOT_OBJECT))
        .when(~epoch_ok, F.lit(M.BAD_EPOCH))
        .when(~key_ok, F.lit(M.BAD_KEY))
    )
    out = parsed.withColumn("reason", reason)
    accepted = F.col("reason").isNull()
    out = out.withColumn("subreddit", F.when(accepted, F.coalesce("_ks", F.lit(defaults.UNKNOWN)))).withColumn(
        "epoch", F.when(accepted, F.coalesce("_en", epoch_seconds(F.col("arrived_at"))))
    )
    # The staged columns above are each computed once. A filter on ``reason`` would otherwise
    # be pushed below these projections with every column replaced by its definition, which
    # repeats the decoding and JSON parsing dozens of times per message. The partition id is
    # non-deterministic, so filters that reference it stop at this projection.
    return out.drop("_v", "_ev", "_kv", "_en", "_ks").withColumn(FENCE, F.spark_partition_id())


def accepted_only(checked: DataFrame) -> DataFrame:
    """Accepted rows of :func:`validate_messages` output."""
    return checked.where(F.col("reason").isNull() & (F.col(FENCE) >= 0)).drop(FENCE)


def rejected_only(checked: DataFrame) -> DataFrame:
    """Rejected rows of :func:`validate_messages` output."""
    return checked.where(F.col("reason").isNotNull() & (F.col(FENCE) >= 0)).drop(FENCE)


def checked_messages(deliveries: DataFrame, keep_empty: bool = False, positions: bool = True) -> DataFrame:
    """Flatten, decode and validate: every message with its ``reason`` (null if accepted)."""
    return validate_messages(decode_messages(flatten_deliveries(deliveries, keep_empty, positions)))


def valid_messages(deliveries: DataFrame, positions: bool = True) -> DataFrame:
    """Accepted messages with their key and epoch, before any window is assigned."""
    return accepted_only(checked_messages(deliveries, positions=positions)).select(
        "delivery_id", "shard_id", "arrived_at", "position", "sequence_number", "subreddit", "epoch",
    )


def accepted_messages(deliveries: DataFrame, window_s=defaults.WINDOW_S, positions: bool = True) -> DataFrame:
    """Accepted messages with ``subreddit``, ``epoch``, ``window_start`` and arrival columns.

    Messages whose window start does not fit a 64-bit integer are left out."""
    return (
        valid_messages(deliveries, positions)
        .withColumn("window_start", window_floor(F.col("epoch"), window_s))
        .where(F.col("window_start").isNotNull())
    )


def authored_messages(deliveries: DataFrame, window_s=defaults.WINDOW_S) -> DataFrame:
    """Key, window and author of each accepted message. The author is null when the message
    names nobody."""
    accepted = accepted_only(checked_messages(deliveries, positions=False))
    author = M.text_field(F.col("payload"), "author")
    return accepted.select(
        "subreddit", window_floor(F.col("epoch"), window_s).alias("window_start"),
        F.when(~author.isin("", defaults.UNKNOWN, defaults.DELETED), author).alias("author"),
    )


def archived_messages(messages: DataFrame, window_s=defaults.WINDOW_S) -> DataFrame:
    """The accepted ones of ``messages`` as typed records, for keeping."""
    accepted = accepted_only(validate_messages(decode_messages(messages)))
    payload = F.col("payload")
    return accepted.where(window_floor(F.col("epoch"), window_s).isNotNull()).select(
        "shard_id", "sequence_number", "subreddit", F.floor("epoch").cast("bigint").alias("ingested_epoch"),
        M.text_field(payload, "ingested_at").alias("ingested_at"),
        M.integer_field(payload, "created_utc").alias("created_utc"), M.integer_field(payload, "score").alias("score"),
        M.text_field(payload, "author").alias("author"), M.text_field(payload, "body").alias("body"),
    )
