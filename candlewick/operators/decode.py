"""Decoding transport records into trades.

One JSON parse per record feeds every view of it: the lineage-preserving
decode, the valid and malformed splits, and the full trade contract with a
reject reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions import json as J
from candlewick.functions.rows import keep_where
from candlewick.functions.text import utf8_text
from candlewick.functions.times import millis_to_timestamp
from candlewick.schemas import NUMBER_FIELDS, TEXT_FIELDS, TRADE_FIELDS


def typed_trade(parsed: Column) -> Column:
    """Struct of the eight trade fields from a parsed object.

    A field is null when missing, JSON null, or of a JSON type that does not
    fit (a quoted number, a fraction for a long, a number for text).
    """
    fields = []
    for f in TRADE_FIELDS:
        v = parsed[f]
        if f in TEXT_FIELDS:
            fields.append(J.as_string(v).alias(f))
        elif f in NUMBER_FIELDS:
            fields.append(J.as_double(v).alias(f))
        else:
            fields.append(J.as_long(v).alias(f))
    return F.struct(*fields)


def with_typed_fields(parsed_df: DataFrame, parsed: str = "_parsed") -> DataFrame:
    """Add ``_t_<field>`` (JSON type name) and ``_v_<field>`` (typed value or null) for each trade field.

    Each type name and typed value is computed once, in its own projection,
    and later expressions refer to the columns.  Written inline, the same
    type tests would sit inside conditional branches, where Spark does not
    share common subexpressions, and run many times per record.
    """
    p = F.col(parsed)
    with_types = parsed_df.select("*", *[J.json_type(p[f]).alias(f"_t_{f}") for f in TRADE_FIELDS])
    values = []
    for f in TRADE_FIELDS:
        v, t = p[f], F.col(f"_t_{f}")
        if f in TEXT_FIELDS:
            values.append(F.when(J.type_is_string(t), F.try_variant_get(v, "$", "string")).alias(f"_v_{f}"))
        elif f in NUMBER_FIELDS:
            values.append(F.when(J.type_is_number(t), F.try_variant_get(v, "$", "double")).alias(f"_v_{f}"))
        else:
            values.append(F.when(J.type_is_integer(t), F.try_variant_get(v, "$", "bigint")).alias(f"_v_{f}"))
    return with_types.select("*", *values)


def typed_fields_struct() -> Column:
    """The trade struct from the ``_v_<field>`` columns of :func:`with_typed_fields`."""
    return F.struct(*[F.col(f"_v_{f}").alias(f) for f in TRADE_FIELDS])


def with_parsed(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``_text`` (UTF-8 text of the value) and ``_parsed`` (variant struct)."""
    return (records
            .withColumn("_text", utf8_text(value_col))
            .withColumn("_parsed", J.parse_object(F.col("_text"), TRADE_FIELDS)))


def decode_records(records: DataFrame) -> DataFrame:
    """Decode every record, keeping its lineage; nothing is dropped.

    Output: ``json`` (the value as UTF-8 text), ``kafka_topic``,
    ``kafka_partition``, ``kafka_offset``, ``kafka_timestamp`` and ``trade``,
    the typed struct, null when the value is null, not JSON or not an object.
    The key is dropped.
    """
    p = with_typed_fields(with_parsed(records))
    trade = F.when(J.is_object(F.col("_parsed")), typed_fields_struct())
    return p.select(
        F.col("_text").alias("json"),
        F.col("topic").alias("kafka_topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_timestamp"),
        trade.alias("trade"),
    )


def valid_trades(decoded: DataFrame) -> DataFrame:
    """Decoded trades with an id, a symbol, price > 0 and quantity >= 0.

    Spark orders NaN above every number, so a NaN price passes, as does
    Infinity; side, exchange and times are not checked.  ``event_time`` is
    null when ``trade_ts`` is null or outside the timestamp range.
    """
    t = F.col("trade")
    return keep_where(
        decoded, is_valid(),
        *[t[f].alias(f) for f in TRADE_FIELDS],
        F.col("kafka_partition").alias("partition"),
        F.col("kafka_offset").alias("offset"),
        millis_to_timestamp(t.trade_ts).alias("event_time"),
    )


def malformed_records(decoded: DataFrame) -> DataFrame:
    """Raw text of records that carry no decodable trade or no trade id.

    Not the complement of :func:`valid_trades`: a record with an id but a bad
    price, quantity or symbol is in neither.
    """
    return keep_where(decoded, is_malformed(), F.col("json").alias("value"))


def is_valid() -> Column:
    """The decoded record is a valid trade (see :func:`valid_trades`)."""
    t = F.col("trade")
    return (t.isNotNull() & t.trade_id.isNotNull() & t.symbol.isNotNull()
            & (t.price > 0) & (t.quantity >= 0))


def is_malformed() -> Column:
    """The decoded record goes to the dead letters (see :func:`malformed_records`)."""
    t = F.col("trade")
    return t.isNull() | t.trade_id.isNull()
