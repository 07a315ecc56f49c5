"""Half-up shares agree with exact rational rounding for any count and total."""

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from clickflow.functions.buckets import half_up_share


def exact_half_up(count: int, total: int) -> float:
    if total == 0:
        return 0.0
    scaled = Fraction(100 * count, total) + Fraction(1, 2)
    return (scaled.numerator // scaled.denominator) / 100


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(0, 10**9)), min_size=1, max_size=40))
def test_half_up_share(spark, pairs):
    rows = [(min(c, n), n) for c, n in pairs]
    df = spark.createDataFrame(rows, "c bigint, n bigint")
    got = [r[0] for r in df.select(half_up_share("c", "n")).collect()]
    assert got == [exact_half_up(c, n) for c, n in rows]
