"""Rounding rules as column expressions.

Two rules are used, and both are written as explicit double arithmetic so that
every engine evaluating the same formula gets the same bits:

* ``round_even``: scale, round half to even with ``rint``, unscale.  This is the
  rule of the Python analysis steps (100 - 18.75 = 81.25 is reported as 81.2).
* ``round_half_up``: scale, round half away from zero, unscale.  This is the
  rule of the SQL reports.

Spark's own ``round``/``bround`` round the decimal text of a double, which can
differ at ties from the scaled binary value, so they are not used for doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _double(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def round_even(c: Column | str, places: int) -> Column:
    """Round half to even at ``places`` decimals on the scaled double value."""
    scale = F.lit(float(10 ** places))
    return F.rint(_double(c) * scale) / scale


def round_half_up(c: Column | str, places: int) -> Column:
    """Round half away from zero at ``places`` decimals on the scaled double value."""
    x = _double(c)
    scale = F.lit(float(10 ** places))
    return F.signum(x) * F.floor(F.abs(x) * scale + F.lit(0.5)) / scale
