"""Clustering with pivots against plain k-means in Python integers."""

import hashlib
import math
import random

import pytest

from carrinho.llm.centroid_clusters import cluster_vectors, clustered_embeddings_job, integer_vectors


def _plain(vectors, clusters, rounds):
    """{id: (cluster, distance, cluster inertia, inertia, digest)} of vectors without repeated ids."""
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:clusters]]

    def assign():
        far = lambda v: [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
        return {i: min((d, k) for k, d in enumerate(far(v))) for i, v in vectors.items()}

    for _ in range(rounds):
        members = {}
        for i, (_, k) in assign().items():
            members.setdefault(k, []).append(vectors[i])
        for k, rows in members.items():
            centroids[k] = [sum(column) // len(rows) for column in zip(*rows)]
    final, inertia = assign(), {}
    for d, k in final.values():
        inertia[k] = inertia.get(k, 0) + d
    digest = lambda k: hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()
    return {i: (k, d, inertia[k], sum(inertia.values()), digest(k)) for i, (d, k) in final.items()}


def _rows(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_equals_plain_clustering(spark):
    rng = random.Random(8)
    table = {i: [rng.choice([-1.5, 0.0, 2.25]) + rng.gauss(0, 0.3) for _ in range(6)] for i in range(300)}
    table |= {i: table[i % 7] for i in range(300, 400)}  # ties
    odd = [(900, None, 1), (901, [], 1), (902, [1.0] * 5, 1), (903, [1.0] * 5 + [None], 1), (904, [math.nan] * 6, 1), (905, [math.inf] * 6, 1)]
    rows = [(i, v, 0) for i, v in table.items()] + odd
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster int").repartition(5)
    whole = {i: [math.floor(256 * x) for x in v] for i, v in table.items()}
    for clusters, rounds in [(12, 5), (1, 2), (40, 3)]:
        assert _rows(cluster_vectors(integer_vectors(df, 6), clusters, rounds)) == _plain(whole, clusters, rounds)
    few = df.where("vec_id < 3")
    assert _rows(cluster_vectors(integer_vectors(few, 6))) == _plain({i: whole[i] for i in range(3)}, 40, 5)


def test_repeated_rows_empty_tables_and_large_components(spark):
    df = spark.createDataFrame([(1, [0.5, 1.0])] * 3 + [(2, [9.0, 9.0])], "vec_id long, embedding array<float>")
    result = cluster_vectors(integer_vectors(df, 2), clusters=2, rounds=1)
    assert sorted((r.vec_id, r.distance) for r in result.collect())[:3] == [(1, 0)] * 3 and result.count() == 4
    assert cluster_vectors(integer_vectors(df.limit(0), 2)).columns == result.columns
    assert cluster_vectors(integer_vectors(df.limit(0), 2)).count() == 0
    large = spark.createDataFrame([(1, [1e30, 1.0])], "vec_id long, embedding array<float>")
    with pytest.raises(Exception, match="components must lie between"):
        cluster_vectors(integer_vectors(large, 2))


def test_job_equals_plain_clustering(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()
    whole = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in table if len(r.embedding or []) == 64}
    assert _rows(clustered_embeddings_job(spark, small_dir)) == _plain(whole, 40, 5)
