from dataclasses import replace

import numpy as np
import pytest

from starfit.operators import clustering
from starfit.operators.clustering import ITEM_CLUSTERING
from starfit.operators.cores import ITEM_CORE
from starfit.operators.groups import build_group_lookup
from starfit.operators.kmeans import broadcasting, fit_kmeans, tasks
from starfit.operators.kmeans.rules import IterationSettings
from starfit.operators.lookup import BROADCAST_SETTING
from starfit.plans.grouping import publish_groups
from starfit.queries import models_sql, tastes, tastes_sql
from starfit.sources.tables import Inputs, create_small_table
from tests.support import (
    assert_rows,
    connect_duckdb,
    make_ratings_table,
    collect_sorted_rows,
    settings,
)


def distances_to_means(points, labels):
    clusters = np.unique(labels)
    return clusters, np.stack(
        [
            ((points - points[labels == cluster].mean(axis=0)) ** 2).sum(axis=1)
            for cluster in clusters
        ],
        1,
    )


def reference_lloyd(points, labels, max_iterations=100):
    for _ in range(max_iterations):
        clusters, distances = distances_to_means(points, labels)
        previous_labels = labels
        labels = clusters[
            (distances <= distances.min(axis=1, keepdims=True) + 1e-9).argmax(axis=1)
        ]
        if (previous_labels == labels).all():
            break
    return labels


def within_ss(points, labels):
    clusters, distances = distances_to_means(points, labels)
    return distances[np.arange(len(points)), np.searchsorted(clusters, labels)].sum()


def between_ss(points, labels):
    return within_ss(points, np.zeros(len(points))) - within_ss(points, labels)


def assert_good_clustering(points, labels, k):
    """Assert that the labels are stable and about as good as the best of ten randomly initialized Lloyd runs."""
    assert set(labels) == set(range(1, k + 1))
    assert (reference_lloyd(points, labels, 1) == labels).mean() >= 0.995
    rng = np.random.default_rng(0)
    initial_centroids = [
        points[rng.choice(len(points), k, replace=False)] for _ in range(10)
    ]
    runs = [
        reference_lloyd(
            points,
            ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1),
        )
        for centroids in initial_centroids
    ]
    assert between_ss(points, labels) >= 0.9 * max(
        between_ss(points, run) for run in runs
    )


def load_item_vectors(data_dir):
    cells = connect_duckdb(data_dir).execute(tastes_sql.CENTERED_ITEM_CELLS).df()
    pivoted = cells.pivot(index="item_id", columns="user_id", values="value").fillna(0)
    return pivoted.index.tolist(), pivoted.to_numpy()


def run_kmeans(spark, points, initial_labels, iteration_settings, k, n_cells=0):
    rows = [
        (
            point_id,
            np.flatnonzero(point).tolist(),
            point[point != 0].tolist(),
            [int(label)],
        )
        for point_id, (point, label) in enumerate(zip(points, initial_labels))
    ]
    vectors_df = create_small_table(
        spark,
        rows,
        "id bigint, positions array<int>, values array<double>, starts array<int>",
    )
    result = fit_kmeans(vectors_df, points.shape[1], n_cells, [k], iteration_settings)[
        k
    ]
    return result, np.array(
        [label for _, label in collect_sorted_rows(result.labels())]
    )


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(3)
    nonzero_mask = rng.random((60, 12)) < 0.4
    nonzero_mask[:, 0] = True
    return (
        rng.normal(size=(60, 12)) + np.eye(12)[np.arange(60) % 4] * 3
    ) * nonzero_mask


@pytest.mark.parametrize("max_iterations", [0, 1, 100])
def test_lloyd_iterations_match_dense_reference(spark, points, max_iterations):
    initial_labels = np.arange(60) // 15
    result, labels = run_kmeans(
        spark, points, initial_labels, IterationSettings(max_iterations), k=4
    )
    assert (labels == reference_lloyd(points, initial_labels, max_iterations)).all()
    assert result.converged == (max_iterations == 100)
    assert (result.within_ss, result.between_ss) == pytest.approx(
        (within_ss(points, labels), between_ss(points, labels))
    )


def test_tree_aggregation_matches_dense_reference(spark, points, monkeypatch):
    monkeypatch.setattr(broadcasting, "FAN_IN", 2)
    initial_labels = np.arange(60) // 15
    _, labels = run_kmeans(
        spark, points, initial_labels, IterationSettings(3), k=4, n_cells=28_000_000
    )
    assert (labels == reference_lloyd(points, initial_labels, 3)).all()


def test_joined_centroids_match_broadcast_centroids(spark, points):
    iteration_settings = IterationSettings(
        100, tolerance=0.02, hartigan_iterations=2, refill=True
    )
    initial_labels = np.arange(60) // 20
    expected, expected_labels = run_kmeans(
        spark, points, initial_labels, iteration_settings, k=4
    )
    with settings(spark, {BROADCAST_SETTING: 0}):
        result, labels = run_kmeans(
            spark, points, initial_labels, iteration_settings, k=4
        )
    assert (labels == expected_labels).all()
    assert set(labels) == {0, 1, 2, 3}
    assert (result.iterations, result.converged) == (expected.iterations, True)
    assert (result.within_ss, result.between_ss) == pytest.approx(
        (expected.within_ss, expected.between_ss)
    )


def test_distance_ties_use_lowest_label_and_empty_cluster_is_dropped(spark):
    points = np.array([[1.0], [-1.0], [1.0], [-1.0]])
    result, labels = run_kmeans(
        spark, points, [0, 0, 1, 1], IterationSettings(100), k=2
    )
    assert result.converged
    assert labels.tolist() == [0, 0, 0, 0]


def test_refill_reseeds_empty_clusters(spark):
    points = np.repeat(np.eye(4) * [1, 2, 3, 4], 5, axis=0)
    result, labels = run_kmeans(
        spark, points, [0] * 20, IterationSettings(100, refill=True), k=5
    )
    assert result.converged
    assert result.within_ss == pytest.approx(0, abs=1e-9)
    assert len(set(labels)) == 4


def test_item_clusters_meet_quality_threshold_and_ignore_row_order_and_partitioning(
    spark, small_dir, folder, plan_log
):
    item_ids, vectors = load_item_vectors(small_dir)
    assignments = collect_sorted_rows(tastes.cluster_items(spark, small_dir))
    plan_log.assert_scalable()
    labels = np.array([group for _, group in assignments])
    assert [item for item, _ in assignments] == item_ids
    assert_good_clustering(vectors, labels, 10)

    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 17,
        },
    ):
        version = publish_groups(
            Inputs(spark, small_dir).train.orderBy("ts").repartition(7),
            ITEM_CLUSTERING,
            folder,
        )
    assert_rows(version.table("groups"), assignments)
    assert version.facts["converged"]
    assert (
        version.facts["n_unsettled"]
        == (reference_lloyd(vectors, labels, 1) != labels).sum()
    )
    assert version.facts["within_ss"] == pytest.approx(within_ss(vectors, labels))


def test_user_clusters_meet_quality_threshold(spark, small_dir):
    expected = sorted(
        connect_duckdb(small_dir).execute(tastes_sql.USER_FEATURE_VECTORS).fetchall()
    )
    assignments = collect_sorted_rows(tastes.cluster_users(spark, small_dir))
    assert [user for user, _ in assignments] == [user for user, _, _ in expected]
    assert_good_clustering(
        np.array([features for _, _, features in expected]),
        np.array([g for _, g in assignments]),
        10,
    )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_refined_item_groups_match_dense_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    item_ids, vectors = load_item_vectors(data_dir)
    group_by_item = dict(
        connect_duckdb(data_dir).execute("SELECT * FROM item_shelves").fetchall()
    )
    initial_labels = np.array([group_by_item.get(item) or 99 for item in item_ids])
    assert_rows(
        tastes.refine_item_groups(spark, data_dir),
        zip(
            item_ids,
            initial_labels.tolist(),
            reference_lloyd(vectors, initial_labels).tolist(),
        ),
    )


def test_high_cardinality_groups_are_refined_in_slices(
    spark, small_dir, monkeypatch, plan_log
):
    monkeypatch.setattr(tasks, "_PRODUCTS_PER_SLICE", 200)
    item_ids, vectors = load_item_vectors(small_dir)
    initial_labels = 1000 - 37 * (np.arange(len(item_ids)) % (len(item_ids) // 3))
    item_groups = create_small_table(
        spark,
        list(zip(item_ids, initial_labels.tolist())),
        "item_id bigint, item_group int",
    )
    result = clustering.refine_clusters(
        Inputs(spark, small_dir).train,
        ITEM_CORE,
        build_group_lookup(item_groups, "item"),
    )
    assert_rows(
        result.table,
        zip(
            item_ids,
            initial_labels.tolist(),
            reference_lloyd(vectors, initial_labels).tolist(),
        ),
    )
    assert not [plan for plan in plan_log.plans() if "collect_set" in plan]


def test_cluster_count_search_scores_each_k_with_its_own_clusters(spark, small_dir):
    _, vectors = load_item_vectors(small_dir)
    results = (
        tastes.cluster_count_search(spark, small_dir)
        .toPandas()
        .sort_values(["k", "item_id"])
    )
    connection = connect_duckdb(small_dir)
    for k, rows in results.groupby("k"):
        assert_good_clustering(vectors, rows.item_group.to_numpy(), k)
        values_sql = ", ".join(
            f"({item}, {group})" for item, group in zip(rows.item_id, rows.item_group)
        )
        connection.execute(
            f"CREATE OR REPLACE VIEW item_shelves (item_id, item_group) AS VALUES {values_sql}"
        )
        rmse_sql = f"SELECT sqrt(avg((rating - pred) ^ 2)) FROM ({models_sql.ITEM_GROUP_PREDICTIONS})"
        assert rows.test_rmse.unique() == pytest.approx(
            connection.execute(rmse_sql).fetchall()[0]
        )
    assert sorted(set(results.k)) == [5, 10, 15, 20]
    assert results.is_best.equals(results.test_rmse == results.test_rmse.min())


def test_cluster_preview_counts_every_core_item(spark, odd_dir):
    item_ids, _ = load_item_vectors(odd_dir)
    preview = tastes.cluster_preview(spark, odd_dir).toPandas().sort_values("item_id")
    assert preview.groupby("item_group").group_size.first().sum() == len(item_ids)
    for _, group in preview.groupby("item_group"):
        assert group.place.tolist() == list(
            range(1, min(10, group.group_size.iloc[0]) + 1)
        )


def test_cluster_preview_lists_first_items_and_titles_per_cluster(spark, small_dir):
    connection = connect_duckdb(small_dir)
    values_sql = ", ".join(
        map(str, collect_sorted_rows(tastes.cluster_items(spark, small_dir)))
    )
    connection.execute(
        f"CREATE OR REPLACE VIEW item_shelves (item_id, item_group) AS VALUES {values_sql}"
    )
    assert_rows(
        tastes.cluster_preview(spark, small_dir),
        connection.execute(tastes_sql.GROUP_PREVIEW).fetchall(),
    )


@pytest.mark.parametrize("n_items", [0, 9])
def test_rejects_fewer_core_items_than_clusters(spark, n_items):
    ratings = make_ratings_table(
        spark,
        [
            (user, item, 1 + user * item % 5)
            for user in range(10)
            for item in range(n_items)
        ],
    )
    with pytest.raises(ValueError, match=f"10 groups of {n_items} "):
        clustering.fit_clusters(ratings, ITEM_CLUSTERING)


def test_rejects_k_that_collides_with_ungrouped_label(spark):
    with pytest.raises(ValueError, match="ungrouped"):
        clustering.fit_clusters(
            make_ratings_table(spark, []), replace(ITEM_CLUSTERING, k=99)
        )


def test_high_dimensional_centroids_are_merged_before_collect(spark, monkeypatch):
    vector_exprs = (
        "array(int(id % 2), 2 + int(id)) AS positions",
        "array(9D, 1D) AS values",
    )
    vectors_df = spark.range(40).selectExpr(
        "id", *vector_exprs, "array(int(id % 2)) AS starts"
    )
    collected = []
    original_to_arrow = type(vectors_df).toArrow
    monkeypatch.setattr(
        type(vectors_df),
        "toArrow",
        lambda df: collected.append(original_to_arrow(df)) or collected[-1],
    )
    result = fit_kmeans(vectors_df, 50_000, 80, [2], IterationSettings(5))[2]
    assert {len(aggregates) for aggregates in collected} == {1}
    assert_rows(result.labels(), [(n, n % 2) for n in range(40)])
