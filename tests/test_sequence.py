"""Bucketed sequence operators against a brute-force answer in Python, with a
hot key spread over many buckets, NULL keys and NULL order values."""

import random

import pytest
from pyspark.sql import functions as F

from scdlake.operators import sequence
from scdlake.operators.sequence import carry_forward, neighbour, number_and_link, number_rows


def make_rows(seed: int, n: int = 400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", "c", None])
        pos = rnd.choice([None] + list(range(60)))
        val = rnd.choice([None, 1, 2, 3])
        rows.append((i, key, pos, val))
    return rows


def order_key(r):
    i, key, pos, val = r
    return (pos is None, pos if pos is not None else 0, i)


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("direction", ["next", "prev"])
def test_neighbour_matches_brute_force(spark, seed, direction):
    rows = make_rows(seed)
    df = spark.createDataFrame(rows, "i int, k string, pos int, v int")
    bucket = F.struct(F.col("pos").isNull(), F.floor(F.col("pos") / 7))
    out = neighbour(df, key=["k"], bucket=bucket, order=["pos", "i"], values=["v", "i"], direction=direction)
    got = {r["i"]: (r[direction + "_exists"], r[direction + "_i"]) for r in out.collect()}
    want = {}
    for key in {r[1] for r in rows}:
        seq = sorted([r for r in rows if r[1] == key], key=order_key)
        for j, r in enumerate(seq):
            other = j + 1 if direction == "next" else j - 1
            ok = 0 <= other < len(seq)
            want[r[0]] = (ok, seq[other][0] if ok else None)
    assert got == want


def test_carry_forward_matches_brute_force(spark):
    rows = make_rows(3)
    df = spark.createDataFrame(rows, "i int, k string, pos int, v int")
    # Start values grow along the order, as carry_forward requires.
    rank = F.when(F.col("pos").isNull(), F.lit(1_000_000)).otherwise(F.col("pos") * 1000) + F.col("i")
    df = df.withColumn("start", F.when(F.col("v") == 1, rank))
    bucket = F.struct(F.col("pos").isNull(), F.floor(F.col("pos") / 5))
    out = carry_forward(df, key=["k"], bucket=bucket, order=["pos", "i"], value="start", name="seen")
    got = {r["i"]: r["seen"] for r in out.collect()}
    want = {}
    for key in {r[1] for r in rows}:
        seq = sorted([r for r in rows if r[1] == key], key=order_key)
        best = None
        for r in seq:
            if r[3] == 1:
                best = (1_000_000 if r[2] is None else r[2] * 1000) + r[0]
            want[r[0]] = best
    assert got == want


def test_number_rows_is_gapless_and_ordered(spark):
    rows = make_rows(4, 1000)
    df = spark.createDataFrame(rows, "i int, k string, pos int, v int").repartition(5)
    order = [F.col("k").asc_nulls_last(), F.col("pos").asc_nulls_last(), F.col("i").asc()]
    out = number_rows(df, order, "n", partitions=7)
    got = sorted((r["n"], r["i"]) for r in out.collect())
    want = sorted(rows, key=lambda r: (r[1] is None, r[1] or "", r[2] is None, r[2] or 0, r[0]))
    assert [n for n, _ in got] == list(range(1, len(rows) + 1))
    assert [i for _, i in got] == [r[0] for r in want]


@pytest.mark.parametrize("rows", [7, 40, 10_000])
def test_a_busy_key_is_numbered_and_linked_across_parts(spark, tmp_path, monkeypatch, rows):
    monkeypatch.setattr(sequence, "LEAST_ROWS", 50)
    made = [(None if i % 11 == 0 else "busy" if i % 3 else f"k{i % 5}", None if i % 13 == 0 else i * 37 % 101, i % 4, f"u{i}", i) for i in range(600)]
    spark.createDataFrame(made, "k string, a long, b long, u string, t long").repartition(5).write.parquet(f"{tmp_path}/rows")
    out = number_and_link(spark.read.parquet(f"{tmp_path}/rows"), "k", ["a", "b", "u"], "t", "n", rows)
    last = lambda v: (v is None, v or 0)
    want = sorted(made, key=lambda r: ((r[0] is None, r[0] or ""), last(r[1]), r[2], r[3]))
    after = [b[4] if b and a[0] == b[0] else None for a, b in zip(want, [*want[1:], None])]
    assert [tuple(r) for r in out.orderBy("n").collect()] == [(*r, i + 1, t) for i, (r, t) in enumerate(zip(want, after))]
    assert max(r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()) <= max(6 * rows, 120)


def test_rows_are_moved_once_to_be_numbered_and_linked(spark, tmp_path):
    spark.range(100).selectExpr("string(id) AS k", "id AS a", "id AS t", "'document' AS wide").write.parquet(f"{tmp_path}/rows")
    out = number_and_link(spark.read.parquet(f"{tmp_path}/rows"), "k", ["a"], "t", "n", 30)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert sum("Exchange" in line and "shufflepartitionid" in line.lower() for line in plan.splitlines()) == 1
    assert "hashpartitioning(_row" not in plan and "SortMergeJoin" not in plan
