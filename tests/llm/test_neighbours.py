import math

import numpy as np
import pytest

from starfit.llm import neighbours, queries
from starfit.llm.neighbours import find_nearest_neighbours
from starfit.llm.neighbours.cells import shard_by_direction
from starfit.llm.neighbours.collisions import (
    CollisionIndex,
    CollisionSearchConfig,
    QueryWindows,
)
from starfit.llm.tables import SCHEMAS, read_table
from starfit.sources.tables import create_small_table
from tests.llm.support import with_clashing_columns
from tests.support import assert_rows


def brute_force_neighbours(vectors, query_id, k=20):
    scores = (vectors * vectors[query_id]).sum(axis=1)
    return [n for n in np.argsort(-scores, kind="stable").tolist() if n != query_id][:k]


def recall(neighbour_ids, vectors):
    return np.mean(
        [
            len(set(ids) & set(brute_force_neighbours(vectors, query_id))) / 20
            for query_id, ids in neighbour_ids.items()
        ]
    )


@pytest.mark.parametrize("length", [1, 2, 8, 64, 300])
@pytest.mark.parametrize("shape", ["uniform", "clustered", "uneven lengths"])
def test_recall_against_brute_force(shape, length):
    rng = np.random.default_rng(length)
    vectors = rng.normal(size=(3000, length))
    if shape == "clustered":
        vectors = (
            0.05 * vectors + rng.normal(size=(40, length))[rng.zipf(1.5, 3000) % 40]
        )
    if shape == "uneven lengths":
        vectors *= rng.lognormal(sigma=2, size=(3000, 1))
    index = CollisionIndex(np.arange(3000), vectors, CollisionSearchConfig())
    assert (
        recall(
            {
                query_id: index.nearest(vectors[query_id], query_id)[0]
                for query_id in range(0, 3000, 50)
            },
            vectors,
        )
        >= 0.95
    )


def test_few_vectors_reach_collision_threshold():
    vectors = np.random.default_rng(0).normal(size=(8000, 64))
    index = CollisionIndex(
        np.arange(8000),
        vectors / np.linalg.norm(vectors, axis=1)[:, None],
        CollisionSearchConfig(),
    )
    centres = index.directions @ index.points[0]
    assert (
        QueryWindows(index, centres).widen(index.first_radius) >= index.threshold
    ).mean() < 0.1


@pytest.mark.parametrize("cost_of_walking", [0, 16, 10**9])
def test_page_scan_and_page_comparison_both_count_overlapping_windows(
    monkeypatch, cost_of_walking
):
    monkeypatch.setattr(neighbours.collisions, "_COST_OF_WALKING", cost_of_walking)
    index = CollisionIndex(
        np.arange(700),
        np.random.default_rng(0).normal(size=(700, 8)),
        CollisionSearchConfig(),
    )
    centres = index.directions @ index.points[0]
    distances = np.abs(index.points @ index.directions.T - centres)
    windows = QueryWindows(index, centres)
    for radius in (0.01, 0.02, 0.2, 1.2, 1.25, 9):
        collisions = windows.widen(radius)
        in_window = (windows.lows <= index.pages.T) & (index.pages.T < windows.highs)
        assert (collisions == in_window.sum(axis=1)).all() and in_window[
            distances <= 1.4 * radius
        ].all()
        assert (in_window & (distances > 1.4 * radius)).sum(
            axis=0
        ).max() <= 2 * index.page_size


def test_clustered_queries_probe_smaller_fraction_of_shards_as_data_grows(
    spark, monkeypatch
):
    def spy_search(shards, routed_queries, config, original=neighbours._search):
        avg_probes.append(routed_queries.selectExpr("avg(size(shards))").first()[0])
        return original(shards, routed_queries, config)

    monkeypatch.setattr(neighbours, "_search", spy_search)
    rng = np.random.default_rng(0)
    probed_fractions = []
    for n_shards in (10, 60):
        avg_probes, n_vectors = [], 200 * n_shards
        vectors = rng.normal(size=(n_vectors // 100, 32)).repeat(100, axis=0)
        vectors = (
            (vectors + 0.2 * rng.normal(size=vectors.shape))
            .astype(np.float32)
            .astype(float)
        )
        embeddings = create_small_table(
            spark, enumerate(vectors), SCHEMAS["embeddings"]
        )
        result = find_nearest_neighbours(
            embeddings,
            embeddings.where("vec_id % 50 = 0"),
            CollisionSearchConfig(shard_vectors=200),
        )
        assert (
            recall(
                result.toPandas().groupby("query_id").vec_id.agg(list).to_dict(),
                vectors,
            )
            >= 0.95
        )
        probed_fractions.append(sum(avg_probes) / n_shards)
    assert probed_fractions[1] < probed_fractions[0] / 3 < 0.1


def test_duplicate_vectors_do_not_skew_shards_and_ties_break_by_lowest_id(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-9, 9, size=(900, 6)) * rng.integers(1, 4, size=(900, 1))
    vectors[::3] = 20
    embeddings = create_small_table(
        spark, enumerate(vectors.astype(float)), SCHEMAS["embeddings"]
    )
    config = CollisionSearchConfig(shard_vectors=60, sample_components=2000)
    assert (
        max(
            n
            for _, n in shard_by_direction(embeddings, config)
            .vectors.groupBy("shard")
            .count()
            .collect()
        )
        < 100
    )
    result = (
        find_nearest_neighbours(embeddings, embeddings.where("vec_id % 10 = 0"), config)
        .toPandas()
        .sort_values("rank")
    )
    result = result.groupby("query_id").vec_id.agg(list).to_dict()
    assert recall(result, vectors) >= 0.95
    assert all(
        result[query_id] == brute_force_neighbours(vectors, query_id)
        for query_id in range(0, 900, 30)
    )


def test_sample_embeddings_with_single_and_multiple_shards(spark, small_dir, plan_log):
    embeddings = read_table(spark, small_dir, "embeddings")
    vectors = np.array(
        [row.embedding for row in embeddings.orderBy("vec_id").collect()]
    )
    sharded_config = CollisionSearchConfig(shard_vectors=90, block_queries=9)
    sharded_result = find_nearest_neighbours(
        embeddings, embeddings.where("vec_id % 20 = 0"), sharded_config
    )
    for result in (queries.similar_embeddings(spark, small_dir), sharded_result):
        assert result.dtypes == [
            ("query_id", "bigint"),
            ("rank", "int"),
            ("vec_id", "bigint"),
            ("score", "double"),
        ]
        rows = result.toPandas().sort_values(["query_id", "rank"])
        assert rows["rank"].tolist() == [*range(1, 21)] * len(vectors[::20])
        dot_products = (vectors[rows.query_id] * vectors[rows.vec_id]).sum(axis=1)
        assert rows.score.to_numpy() == pytest.approx(dot_products, rel=1e-12)
        assert rows.groupby("query_id").score.is_monotonic_decreasing.all()
        assert (
            recall(rows.groupby("query_id").vec_id.agg(list).to_dict(), vectors) >= 0.95
        )
    plan_log.assert_scalable()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(100 + n, vector) for n, vector in enumerate(invalid_vectors)] + [
        (None, [9.0, 9.0])
    ]
    rows += [(n, [1.0, 0.0]) for n in range(50)] + [
        (60, [0.0, 3.0]),
        (60, [5.0, 5.0]),
        (61, [-1.0, 0.5]),
    ]
    rows += [(70, [1.0, 2.0, 3.0]), (71, [-1.0, 0.0, 0.0]), (80, [4.0])]
    embeddings = with_clashing_columns(
        create_small_table(spark, rows, SCHEMAS["embeddings"])
    )
    result = find_nearest_neighbours(
        embeddings,
        embeddings.where("vec_id = 1 OR vec_id >= 60"),
        CollisionSearchConfig(k=2, shard_vectors=20),
    )
    expected = [
        (1, 1, 0, 1.0),
        (1, 2, 2, 1.0),
        (60, 1, 61, 1.5),
        (60, 2, 0, 0.0),
        (61, 1, 60, 1.5),
        (61, 2, 0, -1.0),
    ]
    assert_rows(result, [*expected, (70, 1, 71, -1.0), (71, 1, 70, -1.0)])
    assert_rows(find_nearest_neighbours(embeddings.limit(0), embeddings.limit(0)), [])
