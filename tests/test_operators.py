"""Generic operators: duplicate splitting, reporting chains, surrogate keys."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starloom.operators.dedup import REPEATED, mark_repeated, split_duplicates
from starloom.operators.graph import walk_to_root
from starloom.operators.keys import assign_surrogate_keys, first_keys
from starloom.plans.gold import country_groups
from starloom.sources.schemas import struct, L, S
from starloom.sources.store import Warehouse


def test_three_copies_give_two_rejects(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (2, "b")], "k long, v string")
    survivors, rejected = split_duplicates(df, ["k"], [("v", False)])
    assert survivors.count() == 2 and rejected.count() == 2


def test_hot_key_keeps_one_survivor_and_every_other_row(spark):
    # One key holds most rows; values repeat so exact copies are common.
    rng = random.Random(7)
    rows = [(0, rng.randint(0, 50)) for _ in range(3000)] + [(k, k) for k in range(1, 200)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(8)
    survivors, rejected = split_duplicates(df, ["k"], [("v", False)])
    best = {r.k: r.v for r in survivors.collect()}
    assert best[0] == min(v for k, v in rows if k == 0)
    assert survivors.count() + rejected.count() == len(rows)
    assert rejected.where("k = 0").count() == 2999


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagged_duplicates_split_alike_without_another_shuffle(spark):
    rows = [(1, 1, "b"), (1, 1, "a"), (1, 2, "a"), (2, 1, "c"), (2, 1, "c"), (3, None, "d"), (3, None, "e")]
    together = spark.createDataFrame(rows, "k long, part long, v string").repartition(4, "k")
    marked = mark_repeated(together, ["k", "part"])
    assert _plan(marked).count("Exchange") == 1
    flagged = split_duplicates(marked, ["k", "part"], [("v", False)], F.col(REPEATED))
    plain = split_duplicates(together, ["k", "part"], [("v", False)])
    for got, expected in zip(flagged, plain):
        assert sorted(map(str, got.drop(REPEATED).collect())) == sorted(map(str, expected.collect()))


def test_descending_dates_put_nulls_last(spark):
    import datetime as dt
    df = spark.createDataFrame([("x", None, 1), ("x", dt.date(2024, 1, 2), 2),
                                ("x", dt.date(2024, 1, 1), 3)], "k string, d date, v int")
    survivors, _ = split_duplicates(df, ["k"], [("d", True), ("v", False)])
    assert survivors.first().v == 2


def _walk_brute_force(edges: dict[int, int | None]):
    out = {}
    for start in edges:
        seen, cur, depth = {start}, start, 0
        while True:
            nxt = edges[cur]
            if nxt is None or nxt not in edges:
                out[start] = (depth, cur, nxt is None)
                break
            if nxt in seen:
                out[start] = (None, None, False)
                break
            seen.add(nxt)
            cur, depth = nxt, depth + 1
    return out


def test_reporting_chain_matches_brute_force(spark):
    # Made-up reporting lines with a clean top, a missing manager, a
    # self-reference and a two-employee cycle feeding a third employee.
    edges = {1: None, 2: 1, 3: 2, 4: 3, 5: 999, 6: 5, 7: 7, 8: 9, 9: 8, 10: 9, 11: 4}
    df = spark.createDataFrame(list(edges.items()), "employee_id long, reports_to long")
    got = {r.employee_id: (r.depth, r.top_manager_id, r.chain_complete)
           for r in walk_to_root(df, "employee_id", "reports_to").collect()}
    assert got == _walk_brute_force(edges)


def test_surrogates_follow_natural_key_order(spark, scratch_dir):
    wh = Warehouse(spark, str(scratch_dir))
    schema = struct(("sk", L), ("name", S))
    rows = spark.createDataFrame([(f"n{i:04d}",) for i in range(500)], "name string").repartition(5)
    path, nxt = assign_surrogate_keys(wh, rows, ["name"], "sk", 11, str(scratch_dir / "stage"),
                                      str(scratch_dir / "out"), schema)
    got = sorted((r.name, r.sk) for r in spark.read.parquet(path).collect())
    assert [k for _, k in got] == list(range(11, 511)) and nxt == 511
    empty = rows.where(F.lit(False))
    assert assign_surrogate_keys(wh, empty, ["name"], "sk", 511, str(scratch_dir / "s2"),
                                 str(scratch_dir / "o2"), schema) == (None, 511)


def test_first_keys_count_the_rows_of_earlier_groups(spark, scratch_dir):
    sizes = {k: k * 7 % 5 + 1 for k in range(300)}
    groups = spark.createDataFrame(list(sizes.items()), "k long, n long").repartition(6)
    wh = Warehouse(spark, str(scratch_dir / "wh"))
    starts, following = first_keys(wh, groups, "k", "n", 10, str(scratch_dir / "keys"))
    assert "hashpartitioning" not in _plan(starts)
    expected, start = {}, 10
    for k, n in sizes.items():
        expected[k], start = start, start + n
    assert dict(starts.collect()) == expected and following == start


def test_countries_are_hashed_before_they_are_sorted(spark):
    people = spark.createDataFrame([("Peru",), ("PERU",), (None,), ("Chad",)] * 3, "country string")
    groups = country_groups(people, people, people, people.withColumnRenamed("country", "ship_country"))
    assert dict(groups.collect()) == {"PERU": "PERU", "CHAD": "Chad"}
    assert "HashAggregate" in _plan(groups)


def test_declared_column_missing_from_files_reads_as_null(spark, scratch_dir):
    from starloom.sources.schemas import SHIPPERS
    from starloom.sources.tables import read_table
    # A made-up extract without the change-date column.
    spark.createDataFrame([(1, "Speedy", "555")], "shipper_id long, company_name string, "
                          "phone string").write.parquet(str(scratch_dir / "shippers"))
    row = read_table(spark, str(scratch_dir / "shippers"), SHIPPERS).first()
    assert row.shipper_id == 1 and row.last_update is None
