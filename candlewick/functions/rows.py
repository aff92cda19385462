"""Row selection that keeps an expensive expression evaluated once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, condition: Column, *columns: Column) -> DataFrame:
    """Rows meeting ``condition``, projected to ``columns``, in one generator step.

    A plain ``where`` over a derived column lets the optimizer push the
    predicate below the projection that derives it, substituting the
    derivation (a JSON parse, say) into every reference.  Emitting a zero- or
    one-element array through ``inline`` keeps the derivation in a single
    projection that is evaluated once per row.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))
