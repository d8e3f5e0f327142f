"""Comparing two records of one schema under a key specification.

The result is -1, 0 or 1: the sign of the first key leaf that differs, reversed
for descending leaves. Leaves follow the same rules as sorting (typed values,
nested specifications, directions that multiply), and nulls sit where the
leaf's null placement puts them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sortwright.keys import resolve
from sortwright.schema import AvroType


def _leaf_sign(x: Column, y: Column, nulls_first: bool) -> Column:
    low = F.lit(-1) if nulls_first else F.lit(1)
    return (
        F.when(x.isNull() & y.isNull(), F.lit(0))
        .when(x.isNull(), low)
        .when(y.isNull(), -low)
        .when(x < y, F.lit(-1))
        .when(x > y, F.lit(1))
        .otherwise(F.lit(0))
    )


def compare_records(x: Column, y: Column, record: AvroType, spec) -> Column:
    """Sign of ``x`` compared with ``y``, two struct columns holding ``record``."""
    lx = resolve(spec, record, "sort", base=x)
    ly = resolve(spec, record, "sort", base=y)
    result: Column | None = None
    signs = []
    for a, b in zip(lx, ly):
        nulls_first = a.nulls_first if a.nulls_first is not None else a.ascending
        # Null placement is stated for the final order; undo the direction first.
        s = _leaf_sign(a.expr, b.expr, nulls_first if a.ascending else not nulls_first)
        signs.append(s if a.ascending else -s)
    for s in reversed(signs):
        result = s if result is None else F.when(s != 0, s).otherwise(result)
    return (result if result is not None else F.lit(0)).cast("int")
