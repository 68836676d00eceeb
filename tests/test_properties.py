"""Properties of duplicate splitting checked against a brute-force reference."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starloom.operators.dedup import split_duplicates

ROWS = st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(0, 4)),
                          st.one_of(st.none(), st.sampled_from(["a", "b", "B", "é"]))),
                min_size=1, max_size=25)


def _brute_force(rows):
    best = {}
    for k, v, w in rows:
        rank = (v is None, v if v is not None else 0, w is None, w or "")
        if k not in best or rank < best[k][0]:
            best[k] = (rank, (k, v, w))
    return {k: r for k, (_, r) in best.items()}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(1, 4))
def test_survivor_is_the_smallest_row_and_every_row_is_accounted(spark, rows, parts):
    df = spark.createDataFrame(rows, "k long, v long, w string").repartition(parts)
    survivors, rejected = split_duplicates(df, ["k"], [("v", False), ("w", False)])
    got = {r.k: (r.k, r.v, r.w) for r in survivors.collect()}
    assert got == _brute_force(rows)
    assert survivors.count() + rejected.count() == len(rows)
