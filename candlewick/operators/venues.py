"""Normalizing captured exchange frames into trades.

A frame is one WebSocket message holding zero or more trades in its venue's
shape.  All venues are handled in a single pass: each frame is parsed once, the
trimmed, lower-cased venue name says where its trades lie, and one ``explode``
gives a row per trade.  Fields are read as text and then converted with
``try_cast``, so quoted and bare numbers both work and whatever cannot be read is
null: a bad trade never costs the good trades of its frame, and a bad frame
never stops the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions import json as J
from candlewick.functions.rows import keep_where
from candlewick.functions.symbols import canonical_symbol
from candlewick.functions.times import in_trade_time_range, iso_to_millis

VENUES = ("coinbase", "binance", "kraken")

TRADE_OUT_FIELDS = ("trade_id", "exchange", "symbol", "price", "quantity", "side", "trade_ts", "ingest_ts")

# Top-level fields of all venues' frames; a bare Binance trade has its own fields there.
_FRAME_FIELDS = ("channel", "events", "data", "e", "a", "s", "p", "q", "T", "m")

# Where each venue's trades hold what a trade needs.
_PATHS = {
    "coinbase": {"id": "trade_id", "symbol": "product_id", "price": "price", "quantity": "size", "side": "side", "time": "time"},
    "binance": {"id": "a", "symbol": "s", "price": "p", "quantity": "q", "side": "m", "time": "T"},
    "kraken": {"id": "trade_id", "symbol": "symbol", "price": "price", "quantity": "qty", "side": "side", "time": "timestamp"},
}


def venue_key(venue: Column) -> Column:
    """Venue name as matched: trimmed and lower-cased."""
    return F.lower(F.trim(venue))


def _listed(value: Column, path: str = "$") -> Column:
    return F.try_variant_get(value, path, "array<variant>")


def _elements(frame: Column, venue: str) -> Column:
    """The trades of a parsed frame as a list of JSON values; null for frames that carry none."""
    if venue == "coinbase":
        lists = F.filter(F.transform(_listed(frame.events), lambda event: _listed(event, "$.trades")), lambda x: x.isNotNull())
        return F.when(J.as_string(frame.channel) == "market_trades", F.flatten(lists))
    if venue == "kraken":
        return F.when(J.as_string(frame.channel) == "trade", _listed(frame.data))
    wrapped = F.try_variant_get(frame.data, "$", "map<string, variant>")
    bare = F.map_from_arrays(F.array(*[F.lit(f) for f in _FRAME_FIELDS[3:]]), F.array(*[frame[f] for f in _FRAME_FIELDS[3:]]))
    trade = F.coalesce(wrapped, bare)
    return F.when(J.as_string(trade["e"]) == "aggTrade", F.array(F.to_variant_object(trade)))


def _side(venue: str, reported: Column) -> Column:
    """The taker's side.

    Coinbase reports the maker's, and none means a buying maker; Binance says whether the buyer was the maker;
    Kraken reports the taker's, and anything but a buy is a sell.
    """
    if venue == "coinbase":
        return F.when(reported.isNull() | (F.upper(reported) == "BUY"), "SELL").otherwise("BUY")
    if venue == "binance":
        return F.when(F.lower(reported) == "true", "SELL").otherwise("BUY")
    return F.when(F.lower(reported) == "buy", "BUY").otherwise("SELL")


def frame_trades(frames: DataFrame, venues=VENUES) -> DataFrame:
    """Normalize frames of any mix of venues into one trade table.

    Output: ``frame_id``, ``venue`` as stored, and the eight trade fields,
    one row per trade; a frame received twice yields its trades twice.
    ``ingest_ts`` is the frame's receive time in epoch milliseconds.
    Unknown or null venues and frames that are not JSON objects give no rows.
    """
    def by_venue(one):
        found = F.lit(None)
        for venue in venues:
            found = F.when(F.col("_venue") == venue, one(venue)).otherwise(found)
        return found

    parsed = frames.select("frame_id", "venue", venue_key(F.col("venue")).alias("_venue"),
                           F.unix_millis(F.col("received_at")).alias("ingest_ts"),
                           J.parse_object(F.col("frame"), _FRAME_FIELDS).alias("_frame"))
    # The generator step keeps the parse from being copied into every expression that reads it.
    parsed = keep_where(parsed, F.col("_venue").isin(*venues) & J.is_object(F.col("_frame")), *map(F.col, parsed.columns))
    trades = parsed.select("frame_id", "venue", "_venue", "ingest_ts",
                           F.explode(by_venue(lambda venue: _elements(F.col("_frame"), venue))).alias("_trade"))
    text = {part: by_venue(lambda venue: F.try_variant_get("_trade", f"$.{_PATHS[venue][part]}", "string")).alias(part)
            for part in _PATHS["coinbase"]}
    fields = trades.select("frame_id", "venue", "_venue", "ingest_ts", *text.values())
    return fields.select(
        "frame_id", "venue",
        F.concat("_venue", F.lit(":"), "id").alias("trade_id"),
        F.col("_venue").alias("exchange"),
        canonical_symbol("symbol").alias("symbol"),
        F.col("price").try_cast("double").alias("price"),
        F.col("quantity").try_cast("double").alias("quantity"),
        by_venue(lambda venue: _side(venue, F.col("side"))).alias("side"),
        F.when(F.col("_venue") == "binance", F.col("time").try_cast("bigint"))
        .otherwise(iso_to_millis(F.col("time"))).alias("trade_ts"),
        "ingest_ts",
    )


def _finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def venue_reject_reason() -> Column:
    """First rule a normalized venue trade breaks, or null when it can be published."""
    price, qty, ts = F.col("price"), F.col("quantity"), F.col("trade_ts")
    return (F.when(F.col("trade_id").isNull(), F.lit("bad_id"))
            .when(F.col("symbol").isNull(), F.lit("bad_symbol"))
            .when(price.isNull() | ~_finite(price) | (price <= 0), F.lit("bad_price"))
            .when(qty.isNull() | ~_finite(qty) | (qty < 0), F.lit("bad_quantity"))
            .when(ts.isNull() | ~in_trade_time_range(ts), F.lit("bad_time")))


def with_reject_reason(trades: DataFrame) -> DataFrame:
    return trades.withColumn("reason", venue_reject_reason())


def publishable(checked: DataFrame) -> DataFrame:
    """Trades that pass every rule (the input carries ``reason``)."""
    return checked.where(F.col("reason").isNull()).drop("reason")


def venue_rejects(checked: DataFrame) -> DataFrame:
    """Trades that fail a rule: frame, venue, id and the first reason."""
    return checked.where(F.col("reason").isNotNull()).select("frame_id", "venue", "trade_id", "reason")
