"""Ranking, graph and sketch operators against brute-force answers on built rows."""

import os
import random
from collections import Counter

from pyspark.sql import functions as F

from carrinho.operators.graph import connected_components
from carrinho.operators.ranking import share_levels, top_k_with_ties
from carrinho.operators.sketches import approx_distinct, bernoulli_sample, heavy_hitters
from carrinho.session import temporary_tables


def test_share_levels_match_brute_force(spark):
    rng = random.Random(3)
    # Many ties, one hot value holding a third of the rows, and NULLs.
    values = [rng.choice([1.0, 2.0, 2.5, None]) for _ in range(300)] + [rng.uniform(-5, 5) for _ in range(300)] + [7.0] * 300
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double")
    present = [v for v in values if v is not None]
    for ranges in (1, 5):
        got = {r.id: r.level for r in df.withColumn("level", share_levels(df, "v", 5, ranges)).collect()}
        for i, v in enumerate(values):
            assert got[i] == (None if v is None else 1 + 5 * sum(x < v for x in present) // len(values))


def test_share_levels_of_no_rows(spark):
    df = spark.createDataFrame([], "id int, v double")
    assert df.withColumn("level", share_levels(df, "v", 5)).count() == 0


def test_top_k_with_ties_keeps_boundary_ties(spark):
    rows = [("a", 10), ("b", 9), ("c", 9), ("d", 8), ("e", 8), ("f", 1)]
    df = spark.createDataFrame(rows, "k string, v long")
    got = sorted((r.k, r.rank) for r in top_k_with_ties(df, "v", 4).collect())
    assert got == [("a", 1), ("b", 2), ("c", 2), ("d", 4), ("e", 4)]
    assert top_k_with_ties(df.where(F.lit(False)), "v", 3).count() == 0


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comp.values() for n in members}


def test_connected_components_match_union_find(spark):
    rng = random.Random(5)
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)]  # long path: many propagation rounds
    noise = [(f"m{rng.randrange(60):03d}", f"m{rng.randrange(60):03d}") for _ in range(50)]
    edges = chain + noise
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _union_find(edges)


def test_steps_with_small_results_take_few_tasks(spark):
    # The driver keeps a record of every task, so its memory grows with their number.
    settings = {"spark.sql.shuffle.partitions": "50", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    edges, context = spark.createDataFrame([(i, i + 1) for i in range(30)], "src long, dst long"), spark.sparkContext
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        context.setJobGroup("components", "")
        assert {r.component for r in connected_components(edges).collect()} == {0}
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for name, value in before.items():
            spark.conf.set(name, value)
    jobs, known = context.statusTracker().getJobIdsForGroup("components"), context.statusTracker()
    stages = {s for job in jobs for s in known.getJobInfo(job).stageIds}
    assert sum(info.numCompletedTasks for info in map(known.getStageInfo, stages) if info) < 2000


def test_temporary_tables_go_at_the_end(spark):
    with temporary_tables(spark) as keep:
        table = keep(spark.range(100).repartition(40))
        assert table.count() == 100 and table.rdd.getNumPartitions() < 10
        assert keep(table.where("id < 0")).count() == 0
        folder = os.path.dirname(table.inputFiles()[0].removeprefix("file://"))
        assert os.path.isdir(folder)
    assert not os.path.exists(os.path.dirname(folder))


def test_heavy_hitters_bounds(spark):
    rng = random.Random(9)
    items = ["hot"] * 400 + ["warm"] * 30 + [f"x{rng.randrange(5000)}" for _ in range(9570)]
    df = spark.createDataFrame([(i,) for i in items], "p string")
    n = len(items)
    got = {r.p: r.est_count for r in heavy_hitters(df, "p", 0.002).collect()}
    true = Counter(items)
    for p, c in true.items():
        if c >= 0.002 * n:
            assert p in got
        if c < 0.001 * n:
            assert p not in got
    for p, est in got.items():
        assert abs(est - true[p]) <= 0.001 * n


def test_heavy_hitters_return_every_equally_frequent_value(spark):
    df = spark.range(20_000).selectExpr("concat('p', id % 2000) as p")
    assert heavy_hitters(df, "p", 0.0005).count() == 2000


def test_approx_distinct_within_five_percent(spark):
    df = spark.range(0, 50000).select((F.col("id") % 12345).alias("c"))
    est = df.agg(approx_distinct("c").alias("e")).first().e
    assert abs(est - 12345) <= 0.05 * 12345


def test_bernoulli_sample_is_repeatable_and_partition_free(spark):
    df = spark.range(0, 20000).select(F.col("id").cast("string").alias("k"))
    a = {r.k for r in bernoulli_sample(df, 0.1, 42, "k").collect()}
    b = {r.k for r in bernoulli_sample(df.repartition(13), 0.1, 42, "k").collect()}
    c = {r.k for r in bernoulli_sample(df, 0.1, 43, "k").collect()}
    assert a == b and a != c
    assert abs(len(a) - 2000) <= 4 * (0.09 * 20000) ** 0.5 + 1


def test_grouped_median_matches_numpy(spark):
    import numpy as np

    from carrinho.operators.ranking import grouped_median

    rng = random.Random(21)
    rows = [("hot", float(rng.randrange(2000))) for _ in range(6001)]  # a group with most rows, many ties
    rows += [("even", v) for v in (1.0, 2.0, 10.0, 20.0)]
    rows += [("one", 5.0), ("nulls", None), ("nulls", 3.0), (None, 7.0), (None, 9.0)]
    rows += [(f"g{i}", rng.uniform(0, 100)) for i in range(200) for _ in range(3)]
    df = spark.createDataFrame(rows, "g string, v double")
    for accuracy in (50, 10000):
        got = {r.g: r.m for r in grouped_median(df, ["g"], "v", "m", accuracy=accuracy).collect()}
        groups = {}
        for g, v in rows:
            if v is not None:
                groups.setdefault(g, []).append(v)
        assert set(got) == set(groups)
        for g, vs in groups.items():
            assert got[g] == float(np.median(vs)), g


def test_connected_components_on_reversed_chains_and_stars(spark):
    rng = random.Random(13)
    chain = [(f"c{i + 1:04d}", f"c{i:04d}") for i in range(200)]  # ids descend along the path
    star = [("s0000", f"s{i:04d}") for i in range(1, 100)]  # one hub holding many edges
    rand = [(f"r{rng.randrange(300):04d}", f"r{rng.randrange(300):04d}") for _ in range(250)]
    edges = chain + star + rand
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    want = _union_find([(a, b) for a, b in edges if a != b])
    assert {k: v for k, v in got.items()} == {k: v for k, v in want.items() if k in got}
    assert set(got) == {n for e in edges if e[0] != e[1] for n in e}


def test_neighbour_in_group_matches_lag_and_lead(spark):
    import datetime as dt

    from pyspark.sql import Window

    from carrinho.operators.sequence import neighbour_in_group

    rng = random.Random(1)
    rows = []
    for i in range(3000):
        g = "hot" if i % 3 else rng.choice(["a", "b", None, "c"])  # one group holds two thirds of the rows
        t = dt.datetime(2023, 1, 1) + dt.timedelta(minutes=rng.randrange(100000))
        rows.append((g, t, f"o{i:05d}", rng.choice(["x", "y", None]), rng.choice([1, 2, None])))
    df = spark.createDataFrame(rows, "g string, t timestamp_ntz, id string, v string, n int")
    w = Window.partitionBy("g").orderBy("t", "id")
    for direction, fn, prefix in (("previous", F.lag, "prev_"), ("next", F.lead, "next_")):
        got = neighbour_in_group(df, ["g"], ["t", "id"], ["v", "n", "t"], direction, slices=7)
        got = got.select("id", *[prefix + c for c in ["v", "n", "t"]])
        want = df.select("id", *[fn(c).over(w).alias(prefix + c) for c in ["v", "n", "t"]])
        assert got.schema == want.schema
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_neighbours_at_the_ends_of_the_calendar(spark):
    from carrinho.operators.sequence import neighbour_in_group

    times = ["0001-01-01 00:00:00", "2018-01-02 03:04:05", "2999-12-31 23:59:59"]
    df = spark.createDataFrame([("a", t) for t in times], "g string, t string").selectExpr("g", "cast(t as timestamp_ntz) t")
    got = neighbour_in_group(df, ["g"], ["t"], ["t"], slices=3).selectExpr("cast(t as string) t", "cast(prev_t as string) p")
    assert {r.t: r.p for r in got.collect()} == dict(zip(times, [None, *times]))
