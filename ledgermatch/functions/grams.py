"""Character q-grams for blocking LIKE comparisons.

``s LIKE '%t%'`` (and the begins / ends forms) can only hold when ``s``
contains every literal run of ``t`` - the text between ``%`` and ``_``
wildcards.  So any q-gram of a literal run of ``t`` must be a q-gram of ``s``:
joining on a shared q-gram is an exact pre-filter, and the LIKE itself is then
tested on the surviving pairs.  All expressions are JVM-side higher-order
functions over the whole text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM_LENGTH = 4


def text_grams(text: Column, q: int = GRAM_LENGTH) -> Column:
    """Distinct q-grams of the whole text (empty when shorter than q, NULL for NULL)."""
    n = F.length(text) - F.lit(q - 1)
    grams = F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda p: F.substring(text, p, q))
    return F.when(F.length(text) >= q, F.array_distinct(grams)).otherwise(F.array().cast("array<string>"))


def literal_grams(pattern: Column, q: int = GRAM_LENGTH) -> Column:
    """Distinct q-grams of the literal runs of a LIKE pattern.

    Empty when no run is q characters long.  Backslashes are ordinary characters.
    """
    runs = F.filter(F.split(pattern, "[%_]"), lambda seg: F.length(seg) >= q)
    grams = F.flatten(
        F.transform(
            runs,
            lambda seg: F.transform(
                F.sequence(F.lit(1), F.length(seg) - F.lit(q - 1)), lambda p: F.substring(seg, p, q)
            ),
        )
    )
    return F.when(pattern.isNotNull(), F.array_distinct(grams)).otherwise(F.array().cast("array<string>"))


def has_literal_gram(pattern: Column, q: int = GRAM_LENGTH) -> Column:
    """Whether :func:`literal_grams` finds any in a pattern."""
    return pattern.rlike(f"[^%_]{{{q}}}")
