"""Maintain tables from the live quote feed. Results are independent of arrival order, batch sizes and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    shiftright,
    struct,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from barwright.functions import clock
from barwright.functions.measures import is_price
from barwright.operators.intervals import merge_intervals
from barwright.operators.quotes import (
    FEED_KEY,
    SEQ_BLOCK_BITS,
    SIDES,
    finalize_bars,
    merge_partial_bars,
    partial_bars,
    filter_valid_messages,
    deduplicate_valid_quotes,
)
from barwright.session import (
    materialize,
    resolve_output_folder,
    estimate_shuffle_partitions,
)
from barwright.sources.partitions import BY_DATE, BY_HOUR, DATE_CHARS
from barwright.sources.snapshots import Snapshot
from barwright.streaming.batches import apply_batches, backfill

SESSION_GAP_SECONDS = 300
MAX_WRITES_PER_PARTITION = 8
# A block above this size (four messages per sequence number) is considered skewed by duplicates.
MAX_MESSAGES_PER_BLOCK = 4 << SEQ_BLOCK_BITS
HEALTH_WINDOW = "15 minutes"
HEALTH_STEP = "5 minutes"
# An alert is raised when more than one in this many messages is invalid.
MESSAGES_PER_ALLOWED_ERROR = 20


def _select_sequence_numbers(quotes: DataFrame) -> DataFrame:
    return BY_HOUR.assign(quotes).select("seq", *BY_HOUR.columns)


def _filter_new_quotes(batch: DataFrame, store: Snapshot) -> DataFrame:
    """Return the valid messages in ``batch`` that are not in the ``seen`` table. In-batch duplicates may remain.

    A resent quote has the same pair and timestamp as the original, so the lookup is pruned to the batch's
    partitions, and to files that overlap its sequence number range. Messages above the highest sequence
    number found there are new and skip the join.
    """
    messages = materialize(filter_valid_messages(batch))
    min_seq, max_seq = messages.agg(F.min("seq"), F.max("seq")).first()
    seen = store.read(
        "seen", BY_HOUR.touched_by(messages), like=_select_sequence_numbers(messages)
    )
    seen = seen.filter(col("seq").between(min_seq, max_seq)).select("seq")
    (max_seen_seq,) = seen.agg(F.max("seq")).first()
    if max_seen_seq is None:
        return messages
    may_be_resent = (col("seq") <= max_seen_seq).eqNullSafe(True)
    unseen = deduplicate_valid_quotes(messages.filter(may_be_resent)).join(
        seen, "seq", "left_anti"
    )
    return messages.filter(~may_be_resent).unionByName(materialize(unseen))


def _record_seen_quotes(sequence_numbers: DataFrame, store: Snapshot) -> None:
    """Append to the ``seen`` table and compact it to limit the files that later batches read per partition."""
    store.append("seen", sequence_numbers, BY_HOUR.columns, pack_chars=DATE_CHARS)
    store.compact("seen", MAX_WRITES_PER_PARTITION)


def _build_partial_bars(messages: DataFrame) -> DataFrame:
    """Build partial bars from materialized ``messages`` with one shuffle, by feed and sequence number block.

    This key co-locates both a quote's duplicates and a partial bar's quotes, while spreading a high-volume minute
    across partitions. Only duplicates can make a block oversized, in which case the batch is deduplicated first.
    """
    block_key = [*FEED_KEY, shiftright("seq", SEQ_BLOCK_BITS)]
    n_messages, max_size = (
        messages.groupBy(*block_key)
        .count()
        .agg(F.sum("count"), F.max("count"))
        .fillna(0)
        .first()
    )
    if max_size > MAX_MESSAGES_PER_BLOCK:
        messages = deduplicate_valid_quotes(messages)
    return partial_bars(
        deduplicate_valid_quotes(
            messages.repartition(
                estimate_shuffle_partitions(messages.sparkSession, n_messages),
                *block_key,
            )
        )
    )


def maintain_minute_bars(messages: DataFrame, folder: str) -> DataStreamWriter:
    """Upsert partial bars per pair, side and minute into the ``bars`` table in ``folder``, including late quotes.

    A batch rewrites only the hours and pair buckets that have new quotes. Partitions for the same date
    share files.
    """

    def upsert(batch: DataFrame, store: Snapshot) -> None:
        new_quotes = _filter_new_quotes(batch, store)
        _record_seen_quotes(_select_sequence_numbers(new_quotes).distinct(), store)
        hours = BY_HOUR.touched_by(new_quotes)
        new_bars = BY_HOUR.assign(_build_partial_bars(new_quotes))
        bars = merge_partial_bars(
            new_bars.unionByName(store.read("bars", hours, like=new_bars))
        )
        store.replace(
            "bars",
            BY_HOUR.assign(bars),
            BY_HOUR.columns,
            partitions=hours,
            pack_chars=DATE_CHARS,
        )

    return apply_batches(messages, folder, upsert)


def stream_minute_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Stream the quote archive into bid and ask minute bars, including late quotes and dropping duplicates."""
    folder = f"{resolve_output_folder(spark, out_dir)}/minute_bars"
    return finalize_bars(
        backfill(
            spark, data_dir, "fx_quotes", folder, maintain_minute_bars, batches
        ).read("bars")
    )


def maintain_quote_sessions(messages: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain the ``sessions`` table in ``folder``. Use :func:`read_sessions` to read it.

    Sessions are stored as one interval per UTC day, so a batch rewrites only the affected dates and pair buckets.
    """

    def upsert(batch: DataFrame, store: Snapshot) -> None:
        quotes = materialize(deduplicate_valid_quotes(_filter_new_quotes(batch, store)))
        _record_seen_quotes(_select_sequence_numbers(quotes), store)
        dates = BY_DATE.touched_by(quotes)
        group_keys = ["pair", *BY_DATE.columns]
        # Quotes in a time bucket as wide as the session gap share a session, so pre-aggregate them before the shuffle.
        time_bucket = clock.floor_div(unix_seconds("ts"), SESSION_GAP_SECONDS).alias(
            "slot"
        )
        new_intervals = (
            BY_DATE.assign(quotes)
            .groupBy(*group_keys, time_bucket)
            .agg(
                F.min("ts").alias("start"),
                F.max("ts").alias("end"),
                count("*").alias("n_quotes"),
            )
            .drop("slot")
        )
        existing = store.read("sessions", dates, like=new_intervals)
        merged = merge_intervals(
            new_intervals.unionByName(existing),
            group_keys,
            SESSION_GAP_SECONDS,
            n_quotes=F.sum,
        )
        store.replace("sessions", merged, BY_DATE.columns, partitions=dates)

    return apply_batches(messages, folder, upsert)


def read_sessions(store: Snapshot) -> DataFrame:
    """Read the sessions written by :func:`maintain_quote_sessions`, merging intervals across midnight."""
    sessions = merge_intervals(
        store.read("sessions"), ["pair"], SESSION_GAP_SECONDS, n_quotes=F.sum
    )
    return sessions.select(
        "pair",
        col("start").alias("session_start"),
        col("end").alias("session_end"),
        "n_quotes",
    )


def stream_quote_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Stream the quote archive into sessions per pair, split at inactivity gaps of over five minutes.

    A late quote can extend a session or merge two sessions.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/quote_sessions"
    return read_sessions(
        backfill(spark, data_dir, "fx_quotes", folder, maintain_quote_sessions, batches)
    )


def maintain_latest_quotes(messages: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain the ``latest`` table in ``folder``. State is only one row per pair, so it uses Spark's state store."""
    side_aggs = [
        F.max(when(col("side") == side, struct("ts", "seq", "price"))).alias(side)
        for side in SIDES
    ]
    latest = (
        filter_valid_messages(messages)
        .groupBy("pair")
        .agg(*side_aggs)
        .select(
            "pair",
            col("bid.price").alias("bid"),
            col("bid.ts").alias("bid_ts"),
            col("ask.price").alias("ask"),
            col("ask.ts").alias("ask_ts"),
            coalesce(col("ask.price") < col("bid.price"), lit(False)).alias("crossed"),
        )
    )

    def upsert(batch: DataFrame, store: Snapshot) -> None:
        updates = materialize(batch)
        unchanged = store.read("latest", like=updates).join(
            updates, "pair", "left_anti"
        )
        store.replace("latest", unchanged.unionByName(updates).hint("rebalance"))

    return apply_batches(latest, folder, upsert).outputMode("update")


def stream_latest_quotes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Stream the quote archive into every pair's current bid and ask. A late quote never replaces a newer one."""
    folder = f"{resolve_output_folder(spark, out_dir)}/latest_quotes"
    return backfill(
        spark, data_dir, "fx_quotes", folder, maintain_latest_quotes, batches
    ).read("latest")


def maintain_feed_health(messages: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain message and error counts per pair and sliding window in the ``windows`` table in ``folder``."""
    valid_side = col("side").isin(*SIDES).eqNullSafe(True)
    valid_price = is_price(col("price")).eqNullSafe(True)
    conditions = {
        "n_messages": lit(True),
        "bad_side": ~valid_side,
        "bad_price": valid_side & ~valid_price,
    }
    alert = MESSAGES_PER_ALLOWED_ERROR * (col("bad_side") + col("bad_price")) > col(
        "n_messages"
    )

    def update_counts(batch: DataFrame, store: Snapshot) -> None:
        counts = (
            batch.groupBy("pair", window("ts", HEALTH_WINDOW, HEALTH_STEP))
            .agg(
                *[
                    count_if(condition).alias(name)
                    for name, condition in conditions.items()
                ]
            )
            .select("pair", col("window.start").alias("window_start"), *conditions)
        )
        counts = materialize(BY_DATE.assign(counts, "window_start"))
        dates = BY_DATE.touched_by(counts, "window_start")
        totals = (
            counts.unionByName(store.read("windows", dates, like=counts).drop("alert"))
            .groupBy("pair", "window_start", *BY_DATE.columns)
            .agg(*[F.sum(name).alias(name) for name in conditions])
        )
        store.replace(
            "windows",
            totals.withColumn("alert", alert),
            BY_DATE.columns,
            partitions=dates,
        )

    return apply_batches(messages, folder, update_counts)


def stream_feed_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Stream the quote archive into 15-minute windows with a 5-minute slide, alerting above 5% invalid messages."""
    folder = f"{resolve_output_folder(spark, out_dir)}/feed_health"
    windows = backfill(
        spark, data_dir, "fx_quotes", folder, maintain_feed_health, batches
    ).read("windows")
    return windows.drop(*BY_DATE.columns)
