"""Canonical trading-pair symbols."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quote currencies split off an undelimited symbol, tried in this order.
QUOTE_SUFFIXES = ("USDT", "USDC", "USD", "EUR", "GBP", "BTC", "ETH")

# No listed suffix ends with another, so at most one can end a symbol and the
# lazy base below finds the same split as trying them in order.
_SPLIT = r"(?s)^(.+?)(" + "|".join(QUOTE_SUFFIXES) + r")\z"


def canonical_symbol(col: Column | str) -> Column:
    """Upper-case ``BASE-QUOTE`` form of a symbol spelling.

    Upper-case (white space kept), turn every ``/`` into ``-``; a symbol that
    then holds a dash is done.  Otherwise split off the first quote currency
    that ends it and leaves a non-empty base; with none it stays unsplit.
    Idempotent and case-insensitive.
    """
    c = F.col(col) if isinstance(col, str) else col
    up = F.translate(F.upper(c), "/", "-")
    return F.when(up.contains("-"), up).otherwise(F.regexp_replace(up, _SPLIT, "$1-$2"))
