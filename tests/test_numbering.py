"""Gap-free numbering equals a global row_number whatever the partitioning."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgermatch.operators.numbering import number_rows


@settings(max_examples=8, deadline=None)
@given(
    keys=st.lists(st.tuples(st.integers(-50, 50), st.integers(0, 5)), min_size=0, max_size=60, unique=True),
    parts=st.integers(1, 7),
    start=st.integers(0, 1000),
)
def test_numbering_matches_sorted_position(spark, keys, parts, start):
    df = spark.createDataFrame(keys, "a bigint, b bigint").repartition(parts)
    numbered, count = number_rows(df, ["a", "b"], start)
    got = sorted((r["recon_reference"], r["a"], r["b"]) for r in numbered.collect())
    expected = [(start + i + 1, a, b) for i, (a, b) in enumerate(sorted(keys))]
    assert count == len(keys)
    assert got == expected
