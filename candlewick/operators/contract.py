"""The trade contract: accept a record only when every field is right.

Stricter than :func:`candlewick.operators.decode.valid_trades`; every record
lands in exactly one of the accepted trades and the rejects, and a reject
carries the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions import json as J
from candlewick.functions.rows import keep_where
from candlewick.functions.text import is_utf8
from candlewick.functions.times import in_trade_time_range
from candlewick.operators.decode import typed_fields_struct, with_parsed, with_typed_fields
from candlewick.schemas import INTEGER_FIELDS, NUMBER_FIELDS, TEXT_FIELDS, TRADE_FIELDS

REASONS = ("undecodable", "missing_field", "bad_type", "bad_price", "bad_quantity", "bad_side", "bad_time")
SIDES = ("BUY", "SELL")


def _finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def reject_reason(parsed: Column, value: Column) -> Column:
    """First contract rule a record breaks, or null when it meets them all.

    Reads the ``_t_<field>`` and ``_v_<field>`` columns of
    :func:`candlewick.operators.decode.with_typed_fields`.
    """
    t = {f: F.col(f"_t_{f}") for f in TRADE_FIELDS}
    v = {f: F.col(f"_v_{f}") for f in TRADE_FIELDS}
    missing = F.lit(False)
    for f in TRADE_FIELDS:
        missing = missing | ~J.is_present(parsed[f])
    bad_type = F.lit(False)
    for f in TEXT_FIELDS:
        bad_type = bad_type | ~J.type_is_string(t[f])
    for f in NUMBER_FIELDS:
        bad_type = bad_type | ~J.type_is_number(t[f])
    for f in INTEGER_FIELDS:
        bad_type = bad_type | ~J.type_is_integer(t[f])
    # An integer too large for a long is a bad time for trade_ts and a bad type for ingest_ts.
    bad_type = bad_type | v["ingest_ts"].isNull()
    price, qty = v["price"], v["quantity"]
    return (F.when(value.isNull() | ~is_utf8(value) | ~J.is_object(parsed), F.lit("undecodable"))
            .when(missing, F.lit("missing_field"))
            .when(bad_type, F.lit("bad_type"))
            .when(~_finite(price) | (price <= 0), F.lit("bad_price"))
            .when(~_finite(qty) | (qty < 0), F.lit("bad_quantity"))
            .when(~v["side"].isin(*SIDES), F.lit("bad_side"))
            .when(v["trade_ts"].isNull() | ~in_trade_time_range(v["trade_ts"]), F.lit("bad_time")))


def check_records(records: DataFrame) -> DataFrame:
    """Every record with its typed trade and reject reason (null when accepted)."""
    p = with_typed_fields(with_parsed(records))
    return p.select(
        "partition", "offset", "timestamp",
        F.col("_text").alias("value"),
        typed_fields_struct().alias("trade"),
        reject_reason(F.col("_parsed"), F.col("value")).alias("reason"),
    )


def accepted(checked: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Records meeting the contract as trades: symbol upper-cased, event time derived.

    ``extra`` names record columns to carry along (``timestamp``, the broker
    append time, for arrival-order reports).
    """
    t = F.col("trade")
    return keep_where(
        checked, F.col("reason").isNull(),
        t.trade_id.alias("trade_id"), t.exchange.alias("exchange"),
        F.upper(t.symbol).alias("symbol"),
        t.price.alias("price"), t.quantity.alias("quantity"), t.side.alias("side"),
        t.trade_ts.alias("trade_ts"), t.ingest_ts.alias("ingest_ts"),
        F.col("partition").alias("partition"), F.col("offset").alias("offset"),
        F.timestamp_millis(t.trade_ts).alias("event_time"),
        *[F.col(c).alias(c) for c in extra],
    )


def rejected(checked: DataFrame) -> DataFrame:
    """Records the contract refuses, with partition, offset, text and reason."""
    return keep_where(checked, F.col("reason").isNotNull(),
                      *[F.col(c).alias(c) for c in ("partition", "offset", "value", "reason")])


def contract_trades(records: DataFrame) -> DataFrame:
    """Shortcut: the accepted trades of a table of transport records."""
    return accepted(check_records(records))


def contract_rejects(records: DataFrame) -> DataFrame:
    """Shortcut: the rejected records of a table of transport records."""
    return rejected(check_records(records))
