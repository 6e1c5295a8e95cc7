"""Tests for block-wise prefix sums."""

from itertools import accumulate

from segmentlab.operators.ordering import with_exclusive_prefix_sum


def test_prefix_sum_spans_blocks_and_preserves_null_group(table):
    rows = [
        (group, step // 3, step, step + 1)
        for group in ("a", None)
        for step in range(10)
    ]
    df = table("g string, block int, step int, n int", *rows)
    result_df = with_exclusive_prefix_sum(
        df, "n", "block", ["step"], "before", by=["g"]
    ).orderBy("g", "step")
    assert [row.before for row in result_df.collect()] == list(
        accumulate(range(10))
    ) * 2
