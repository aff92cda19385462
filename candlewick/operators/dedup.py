"""Removing repeated trades.

In batch, one row per key survives: the one with the smallest ordering
tuple (earliest receipt by default).  The choice is an aggregate, not a
ranking window, so copies collapse map-side before the shuffle: a key
repeated a billion times costs one row per input partition, not one giant
sorted group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_ORDER = ("ingest_ts", "partition", "offset")

# The sign bit of a long: flipping it maps signed order onto unsigned (hex text) order.
_SIGN_BIT = -(2 ** 63)


def inclusive(delay: str) -> str:
    """The watermark delay that keeps rows exactly ``delay`` behind; Spark drops those at the watermark itself.

    Event times are whole milliseconds.
    """
    return f"{delay} 1 millisecond"


def dedup_earliest(df: DataFrame, keys: Sequence[str] = ("trade_id",),
                   order: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """Keep, per key, the row with the smallest ``order`` tuple.

    Remaining columns break exact ties, so the result is deterministic under
    any partitioning.  Column order of the input is kept.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in (*order, *rest)])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns])


def dedup_within_watermark(stream: DataFrame, keys: Sequence[str] = ("trade_id",),
                           event_time: str = "event_time", delay: str = "15 seconds") -> DataFrame:
    """Streaming dedup: drop repeated keys and rows behind the watermark.

    State for a key is kept until the watermark passes its event time plus
    the delay, so state stays bounded; an id reused after that passes again.
    """
    return stream.withWatermark(event_time, inclusive(delay)).dropDuplicatesWithinWatermark(list(keys))


def dedup_earliest_stream_keyed(stream: DataFrame, keys: Sequence[str] = ("trade_id",),
                          order: Sequence[str] = DEFAULT_ORDER, event_ms: str = "trade_ts",
                          event_time: str = "event_time", delay: str = "15 seconds",
                          retention_ms: int | None = None) -> DataFrame:
    """Streaming dedup with the batch rule on pandas keyed state, with optional retention.

    The same rule as :func:`dedup_earliest_stream`, one pandas call per key
    and micro-batch: per key the copy with the smallest ``order`` tuple in
    the first batch holding the key is chosen, and dropped (the key still
    marked seen) when its event time is behind the watermark.  Rows are
    grouped by key on Spark's keyed state store and handed to pandas in
    Arrow batches, packed into four columns.

    Use it when keys must be forgotten: they are remembered for
    ``retention_ms`` beyond their event time, or forever when it is None
    (ids can repeat days apart, and forgetting one lets its next copy
    through).  With a retention, Spark's event-time timeout discards rows
    behind the watermark before the function sees them, so a late copy does
    not mark its key as seen.
    """
    import pandas as pd
    from pyspark.sql.streaming.state import GroupStateTimeout

    keys, order = list(keys), list(order)
    schema = stream.schema
    rest = [c for c in schema.names if c not in (*keys, event_time)]
    width = 16 * len(order)

    def choose(key, batches, state):
        if state.hasTimedOut:
            state.remove()
            return
        if state.exists:
            return
        chunks = [b for b in batches if len(b)]
        if not chunks:
            return
        rows = chunks[0] if len(chunks) == 1 else pd.concat(chunks, ignore_index=True)
        best = rows if len(rows) == 1 else rows.sort_values("_order", kind="mergesort").head(1)
        event = int(best["_order"].iat[0][width:])
        state.update((event,))
        watermark = state.getCurrentWatermarkMs()
        if retention_ms is not None:
            state.setTimeoutTimestamp(max(event, watermark) + int(retention_ms))
        if event >= watermark:
            yield best

    # Spark hands each key's rows to pandas column by column, and that hand-over, not the choice,
    # is the cost; so only four columns cross it.  ``_order`` is the order tuple as fixed-width hex
    # whose text order is the tuple's numeric order (sign bit flipped so negatives sort first),
    # followed by the event time in milliseconds; ``_payload`` carries the other columns as JSON.
    # A null part is sixteen dashes, which sort before any hex digit: nulls first, as in batch.
    order_key = F.concat(*[F.coalesce(F.lpad(F.hex(F.col(c).cast("long").bitwiseXOR(F.lit(_SIGN_BIT))), 16, "0"),
                                      F.lit("-" * 16))
                           for c in order],
                         F.col(event_ms).cast("string"))
    packed = (stream.withWatermark(event_time, inclusive(delay))
              .select(*keys, event_time, order_key.alias("_order"),
                      F.to_json(F.struct(*rest)).alias("_payload")))
    timeout = GroupStateTimeout.EventTimeTimeout if retention_ms is not None else GroupStateTimeout.NoTimeout
    chosen = packed.groupBy(*keys).applyInPandasWithState(choose, packed.schema, "first_event_ms long", "append",
                                                          timeout)
    rest_schema = T.StructType([schema[c] for c in rest])
    return (chosen.withColumn("_rest", F.from_json("_payload", rest_schema))
            .select(*[F.col(c) if c in (*keys, event_time) else F.col(f"_rest.{c}").alias(c)
                      for c in schema.names]))


# Session settings a query needs when it contains :func:`dedup_earliest_stream`, applied while the
# query starts (a started query keeps its own copy of the session settings):
# * stateful operators test rows for lateness against the current watermark, not the previous batch's;
# * Spark's blanket refusals of chained stateful operators and of sorting a stream are lifted: the chain below
#   emits only rows at or after the watermark, so nothing downstream can be dropped as late by mistake, and each
#   trigger's rows are sorted by themselves.
EXACT_STREAM_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.multipleWatermarkPolicy": "max",
    "spark.sql.streaming.unsupportedOperationCheck": "false",
}


def dedup_earliest_stream(stream: DataFrame, keys: Sequence[str] = ("trade_id",),
                          order: Sequence[str] = DEFAULT_ORDER, event_time: str = "event_time",
                          delay: str = "15 seconds") -> DataFrame:
    """Streaming dedup with the batch rule: the first copy by ``order`` wins, late copies never count.

    Per key the copy with the smallest ``order`` tuple in the first
    micro-batch holding the key is kept; a key seen in an earlier batch emits
    nothing again, and keys are remembered for good because ids can repeat
    days apart.  A kept copy whose event time is behind the watermark (the
    largest event time of earlier batches minus ``delay``) is dropped, and
    its key still counts as seen, so a window never gains a trade the batch
    result would not hold.

    The rows of a trigger are shuffled once, by key, and pass three steps:

    1. each partition sorts its rows of the trigger, earliest copy first;
    2. Spark's ``dropDuplicates`` without a watermark on its keys passes the first
       copy of each new key and remembers the key for good;
    3. Spark's ``dropDuplicatesWithinWatermark`` drops what is behind the
       watermark; its state expires with the watermark.

    The watermark is declared on the incoming rows, so it follows every
    trade, repeats included.  Start the query under
    :data:`EXACT_STREAM_SETTINGS` (``candlewick.streaming.jobs`` does).
    """
    # Remaining columns break exact ties, as in batch.
    by = [*order, *[c for c in stream.columns if c not in (*keys, *order)]]
    tracked = stream.withWatermark(event_time, inclusive(delay))
    firsts = tracked.repartition(*keys).sortWithinPartitions(*by)
    # A dedup drops rows behind the watermark unseen if it finds an event time, which is a mark on the column.  The first
    # one must see them, so it gets the time as a new column; the second gets the mark back, without another shuffle.
    unmarked = firsts.withColumn(event_time, F.timestamp_micros(F.unix_micros(event_time)))
    unseen = unmarked.dropDuplicates(list(keys))
    marked = F.col(event_time).alias(event_time, metadata=tracked.schema[event_time].metadata)
    return unseen.select(*[marked if c == event_time else c for c in stream.columns]).dropDuplicatesWithinWatermark(list(keys))
