"""Mending refused trade records whose only faults are quoted numbers or the letter case of the side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions import json as J
from candlewick.functions.rows import keep_where
from candlewick.operators.contract import reject_reason
from candlewick.operators.decode import typed_fields_struct, with_parsed, with_typed_fields
from candlewick.schemas import NUMBER_FIELDS, TRADE_FIELDS

_JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_SIDE_IN_ANY_CASE = r"\A([Bb][Uu][Yy]|[Ss][Ee][Ll][Ll])\z"


def mend_records(records: DataFrame) -> DataFrame:
    """Every refused record with its reason, what is still wrong after mending, and the mended trade.

    A price or quantity that is a string holding just a JSON number becomes that number; a side that spells BUY or
    SELL in any case becomes upper case.  Nothing else is changed or guessed.  ``still`` is null for records that now
    meet the trade contract.
    """
    typed = with_typed_fields(with_parsed(records)).withColumn("reason", reject_reason(F.col("_parsed"), F.col("value")))
    kept = ["partition", "offset", "value", "_text", "_parsed", "reason", *[f"_{k}_{f}" for k in "tv" for f in TRADE_FIELDS]]
    refused = keep_where(typed, F.col("reason").isNotNull(), *[F.col(c).alias(c) for c in kept])
    quoted = refused.select("*", *[F.when(J.type_is_string(F.col(f"_t_{f}")), F.try_variant_get(F.col("_parsed")[f], "$", "string"))
                                   .alias(f"_quoted_{f}") for f in NUMBER_FIELDS])
    changes = {}
    for f in NUMBER_FIELDS:
        number = F.col(f"_quoted_{f}").rlike(_JSON_NUMBER)
        changes[f"_v_{f}"] = F.when(number, F.col(f"_quoted_{f}").try_cast("double")).otherwise(F.col(f"_v_{f}"))
        changes[f"_t_{f}"] = F.when(number, F.lit("DOUBLE")).otherwise(F.col(f"_t_{f}"))
    side = F.col("_v_side")
    changes["_v_side"] = F.when(side.rlike(_SIDE_IN_ANY_CASE), F.upper(side)).otherwise(side)
    mended = quoted.withColumns(changes)
    return mended.select("partition", "offset", F.col("_text").alias("value"), "reason",
                         reject_reason(F.col("_parsed"), F.col("value")).alias("still"), typed_fields_struct().alias("trade"))


def recovered_trades(mended: DataFrame) -> DataFrame:
    """The records that mending made acceptable, as trades with the symbol upper-cased."""
    t = F.col("trade")
    fields = [F.upper(t.symbol).alias(f) if f == "symbol" else t[f].alias(f) for f in TRADE_FIELDS]
    return mended.where("still IS NULL").select("partition", "offset", "reason", *fields)
