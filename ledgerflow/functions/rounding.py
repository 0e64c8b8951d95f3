"""Rounding rules.

Two rules are in use.  Figures of the analysis step round halves to even
after scaling the double (as NumPy rounding does); figures of the SQL views
round halves away from zero after scaling.  Both scale first so that the
result does not depend on how a decimal literal prints.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, places: int) -> Column:
    scale = float(10**places)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def round_half_up(col: Column, places: int) -> Column:
    scale = float(10**places)
    return F.round(col * F.lit(scale), 0) / F.lit(scale)
