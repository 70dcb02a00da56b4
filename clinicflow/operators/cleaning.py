"""Silver cleaning steps: typing, validity, imputation, deduplication, standardisation.

Each step is a pure ``DataFrame -> DataFrame`` function that names no domain column of
its own; callers pass column lists (see :mod:`clinicflow.settings`).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.parsing import lenient_double, lenient_int, positive_finite, strict_timestamp
from clinicflow.functions.text import lower_trim, title_words


def _type_of(df: DataFrame, name: str) -> str:
    return df.schema[name].dataType.simpleString()


def coerce_types(
    df: DataFrame,
    double_cols: Iterable[str] = (),
    int_cols: Iterable[str] = (),
    ts_cols: Iterable[str] = (),
) -> DataFrame:
    """Lenient casts: decimal text to double, numbers to int truncated toward zero, and
    ``yyyy-MM-dd HH:mm:ss`` text to timestamp. Bad text becomes NULL and never fails."""
    changes: dict[str, Column] = {}
    for c in double_cols:
        changes[c] = lenient_double(F.col(c), _type_of(df, c))
    for c in int_cols:
        changes[c] = lenient_int(F.col(c), _type_of(df, c))
    for c in ts_cols:
        changes[c] = strict_timestamp(F.col(c), _type_of(df, c))
    return df.withColumns(changes) if changes else df


def validity(required_cols: Sequence[str] = (), positive_cols: Sequence[str] = ()) -> Column:
    """Row predicate: every required column present and every positive column a finite
    number above zero (NaN, infinity, zero, negatives and NULL fail)."""
    cond = F.lit(True)
    for c in required_cols:
        cond = cond & F.col(c).isNotNull()
    for c in positive_cols:
        cond = cond & positive_finite(c)
    return cond


def drop_invalid(df: DataFrame, required_cols: Sequence[str] = (), positive_cols: Sequence[str] = ()) -> DataFrame:
    """Keep rows with every required column non-NULL (empty strings and NaN count as
    present) and every positive column a finite number above zero."""
    return df.where(validity(required_cols, positive_cols))


def fill_defaults(df: DataFrame, fill_values: Iterable[tuple[str, float]]) -> DataFrame:
    """Replace NULL (and NaN in floating columns) with a constant per column. A listed
    column that is missing raises, as the imputation rule requires it."""
    changes = {}
    for c, value in fill_values:
        col = F.col(c)
        dtype = _type_of(df, c)
        missing = col.isNull() | F.isnan(col) if dtype in ("double", "float") else col.isNull()
        changes[c] = F.when(missing, F.lit(value).cast(dtype)).otherwise(col)
    return df.withColumns(changes)


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    version_col: str,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Keep the row with the highest ``version_col`` per key (NULL keys form one group).

    Rows that tie on the version are ordered by ``tiebreak`` (descending, NULL lowest).
    Written as ``row_number() == 1`` so Spark plans a partial top-1 before the shuffle:
    even a key with a huge number of versions sends at most one row per map task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = [F.col(version_col).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tiebreak]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def standardize_text(df: DataFrame, title_cols: Iterable[str] = (), lower_cols: Iterable[str] = ()) -> DataFrame:
    """Trim spaces; title-case each space-separated word in ``title_cols``; lower-case
    ``lower_cols``. NULL stays NULL and the step is idempotent."""
    changes = {c: title_words(c) for c in title_cols}
    changes.update({c: lower_trim(c) for c in lower_cols})
    return df.withColumns(changes) if changes else df
