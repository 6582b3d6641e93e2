"""Case- and trailing-blank-insensitive text handling.

Source text is dirty (mixed case, trailing blanks), and the business compares
it the way its database collation did: ignoring case and trailing blanks. We
keep the stored strings and compare through ``fold``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: str | Column) -> Column:
    """Lower case with trailing blanks removed; NULL stays NULL."""
    return F.lower(F.rtrim(col(c)))


def folded_in(c: str | Column, values) -> Column:
    """fold(c) IN values (values given already folded). NULL matches nothing."""
    return fold(c).isin(list(values))


def contains_ci(c: str | Column, text: str) -> Column:
    """Substring test ignoring case (SQL ``LIKE '%text%'`` under a case-insensitive collation)."""
    return F.lower(col(c)).contains(text.lower())


def contains_any_ci(c: str | Column, texts) -> Column:
    return reduce(lambda a, b: a | b, [contains_ci(c, t) for t in texts])


def flag_is(c: str | Column, value: str) -> Column:
    """Text flag equals value after folding; NULL flag gives NULL (fails a filter)."""
    return fold(c) == value.lower()


def flag_not(c: str | Column, value: str) -> Column:
    """Text flag is not value after folding; a NULL flag passes."""
    return F.coalesce(fold(c), F.lit("")) != value.lower()


def max_folded(c: str | Column) -> Column:
    """Aggregate: the largest value after folding, shown in one of its original spellings.

    A plain ``max`` orders 'B' before 'a'; this orders by the folded text and
    breaks ties on the original so the result is deterministic. NULLs are skipped.
    """
    c = col(c)
    return F.max(F.when(c.isNotNull(), F.struct(fold(c).alias("k"), c.alias("v"))))["v"]
