"""Label normalisation.

Trimming strips space characters only. Title case upper-cases the first character of each
space-separated word and lower-cases the rest, so ``ob-gyn`` becomes ``Ob-gyn`` and ``ENT``
becomes ``Ent``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def title_words(col: Column | str) -> Column:
    return F.initcap(F.trim(_c(col)))


def lower_trim(col: Column | str) -> Column:
    return F.lower(F.trim(_c(col)))


def upper_trim(col: Column | str) -> Column:
    return F.upper(F.trim(_c(col)))
