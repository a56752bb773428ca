"""Money, ratio and tag expressions.

Money is kept as ``decimal(18,2)`` and summed exactly; results are cast to
double only at the end, so a sum of cents never picks up float rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum_double(c: Column | str) -> Column:
    """Exact decimal sum of non-NULL values as a double; NULL when there are none."""
    return F.sum(_col(c)).cast("double")


def safe_ratio(num: Column, den: Column, default: float | None = None) -> Column:
    """``num / den`` as a double; ``default`` when the quotient is undefined."""
    q = F.try_divide(num.cast("double"), den.cast("double"))
    return q if default is None else F.coalesce(q, F.lit(float(default)))


def cents(amount: Column | str) -> Column:
    """A ``decimal(18,2)`` amount as whole cents (bigint)."""
    return (_col(amount) * 100).cast("bigint")


def id_tag(c: Column | str, missing: str = "none") -> Column:
    """An id as decimal text for a point tag, with a stand-in for NULL."""
    return F.coalesce(_col(c).cast("string"), F.lit(missing))
