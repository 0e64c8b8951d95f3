"""Label normalisation shared by every staging table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_label(col: Column | str) -> Column:
    """Trim ordinary spaces (U+0020) at both ends, then upper-case.

    Upper-casing uses full Unicode case mapping, so accented spellings of one
    value meet ('Perú' and 'perú ' both give 'PERÚ').  Nothing else changes:
    a no-break space or a decomposed accent keeps its value apart.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))
