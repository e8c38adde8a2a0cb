"""Tests for nearest-neighbour search and embedding deduplication."""

from __future__ import annotations

import logging
import math

import numpy as np
import pytest

from lakemill.llm import embedding_dedup, jobs
from lakemill.llm.collision_index import CollisionIndex, CollisionSettings
from lakemill.llm.embedding_dedup import group_similar_embeddings
from lakemill.llm.nearest_neighbours import measure_recall, nearest_neighbours
from lakemill.llm.neighbour_descent import DescentSettings
from tests.llm.brute_force import cluster_by_cosine
from tests.support.compare import assert_rows, to_multiset, run_sql

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"
INVALID_VECTORS = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]


def find_exact_neighbours(vectors, query_ids, k):
    scores = vectors[query_ids].astype(float) @ vectors.T.astype(float)
    scores[range(len(query_ids)), query_ids] = -np.inf
    return {
        (query_id, vec_id)
        for query_id, top_k in zip(query_ids, np.argsort(-scores)[:, :k].tolist())
        for vec_id in top_k
    }


@pytest.fixture
def sample(sample_lake_dir):
    vectors, labels = zip(
        *run_sql(
            sample_lake_dir, "SELECT embedding, label FROM embeddings ORDER BY vec_id"
        )[1]
    )
    return np.array(vectors), np.array(labels)


class TestNearestNeighbours:
    def test_job_has_high_recall_and_exact_scores(self, spark, sample_lake_dir, sample):
        vectors = sample[0]
        actual = jobs.nearest_embeddings(spark, sample_lake_dir).collect()
        expected = find_exact_neighbours(vectors, range(0, len(vectors), 20), 20)

        assert len(actual) == len(expected)
        assert len(
            {(row.query_id, row.vec_id) for row in actual} & expected
        ) > 0.95 * len(expected)
        assert all(
            row.score
            == pytest.approx(vectors[row.query_id] @ vectors[row.vec_id], 1e-12)
            for row in actual
        )
        assert sorted(actual) == sorted(
            actual, key=lambda row: (row.query_id, -row.score)
        )

    def test_high_recall_across_shards_for_unnormalized_vectors(self, table):
        rng = np.random.default_rng(1)
        vectors = (
            rng.normal(size=(3000, 24)) * rng.lognormal(0, 0.5, (3000, 1))
        ).astype(np.float32)
        embeddings_df = table(
            [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
            EMBEDDINGS_SCHEMA,
        )
        queries_df = embeddings_df.where("vec_id % 5 = 0")
        expected = find_exact_neighbours(vectors, range(0, 3000, 5), 10)
        neighbours_df = nearest_neighbours(
            queries_df, embeddings_df, k=10, shard_vectors=500
        )

        recall = len(
            set(neighbours_df.select("query_id", "vec_id").collect()) & expected
        ) / len(expected)
        assert recall > 0.95
        assert measure_recall(
            neighbours_df, queries_df, embeddings_df, k=10
        ) == pytest.approx(recall)

    @pytest.mark.parametrize(("dimensions", "verified_share"), [(64, 0.15), (512, 1)])
    def test_high_recall_even_when_few_candidates_can_be_pruned(
        self, dimensions, verified_share
    ):
        vectors = np.random.default_rng(2).normal(size=(8000, dimensions))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        index = CollisionIndex(np.arange(8000), vectors, CollisionSettings())
        actual = {
            pair
            for query_ids, vec_ids, _ in index.search(np.arange(200), vectors[:200], 20)
            for pair in zip(query_ids, vec_ids)
        }

        assert (
            len(actual & find_exact_neighbours(vectors, range(200), 20))
            > 0.95 * 200 * 20
        )
        assert index.verified < verified_share * 200 * 8000

    def test_handles_duplicate_ids_and_invalid_rows(self, table):
        valid_rows = [
            (1, [1.0, 0.0]),
            (3, [2.0, 5.0]),
            (3, [2.0, 5.0]),
            (2, [2.0, -1.0]),
        ]
        valid_rows += [(4, [-3.0, 0.0]), (4, [-4.0, 0.0])]
        invalid_rows = [
            (5, [1.0, 1.0, 1.0]),
            (None, [9.0, 9.0]),
            *enumerate(INVALID_VECTORS, 10),
        ]
        embeddings_df = table(valid_rows + invalid_rows, EMBEDDINGS_SCHEMA)
        neighbours_df = nearest_neighbours(
            embeddings_df.where("vec_id NOT BETWEEN 2 AND 4"), embeddings_df
        )
        assert_rows(neighbours_df, (1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -3.0))

    def test_results_are_independent_of_tile_size(self, table, monkeypatch):
        embeddings_df = table(
            list(enumerate(np.random.default_rng(8).normal(size=(700, 16)).tolist())),
            EMBEDDINGS_SCHEMA,
        )
        queries_df = embeddings_df.where("vec_id % 2 = 0")
        baseline = to_multiset(
            nearest_neighbours(queries_df, embeddings_df, k=5, shard_vectors=50)
        )
        monkeypatch.setattr("lakemill.llm.nearest_neighbours.TILE_NUMBERS", 1)

        assert len(baseline) == 350 * 5
        assert baseline == to_multiset(
            nearest_neighbours(queries_df, embeddings_df, k=5, shard_vectors=50)
        )

    def test_breaks_ties_between_duplicates_by_smallest_id(self, table):
        embeddings_df = table(
            [(vec_id, [0.3, 0.1, 0.7]) for vec_id in range(900)], EMBEDDINGS_SCHEMA
        )
        neighbours_df = nearest_neighbours(
            embeddings_df.where("vec_id = 2"), embeddings_df, k=4, shard_vectors=200
        )
        assert_rows(
            neighbours_df.select("rank", "vec_id"), (1, 0), (2, 1), (3, 3), (4, 4)
        )

    def test_empty_input_returns_no_rows(self, table):
        assert_rows(
            nearest_neighbours(
                table([], EMBEDDINGS_SCHEMA), table([], EMBEDDINGS_SCHEMA)
            )
        )


class TestEmbeddingGroups:
    def groups(self, table, vectors, labels, **settings):
        rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
        return group_similar_embeddings(
            table(rows, EMBEDDINGS_SCHEMA),
            within="label",
            settings=DescentSettings(**settings),
        )

    def test_job_matches_brute_force(self, spark, sample_lake_dir, sample):
        assert_rows(
            jobs.duplicate_embeddings(spark, sample_lake_dir),
            *cluster_by_cosine(*sample),
        )

    def test_finds_pairs_near_threshold_without_false_positives(self, table):
        rng = np.random.default_rng(3)
        originals = rng.normal(size=(1500, 48))
        vectors = np.vstack(
            [originals, originals + rng.normal(0, 0.38, originals.shape)]
        ).astype(np.float32)
        labels = np.tile(rng.integers(2, size=1500), 2) * (np.arange(3000) % 17 > 0)
        actual = sorted(self.groups(table, vectors, labels).collect())
        expected = cluster_by_cosine(vectors, labels)

        assert all(
            row.n_links <= links
            for row, (_, links, _, _) in zip(actual, expected, strict=True)
        )
        assert (
            sum(row.n_links for row in actual)
            >= 0.98 * sum(links for _, links, _, _ in expected)
            > 1000
        )

    def test_link_counts_are_exact_for_clusters_larger_than_neighbour_lists(
        self, table, monkeypatch
    ):
        monkeypatch.setattr(embedding_dedup, "TILE_VECTORS", 100)
        rng = np.random.default_rng(4)
        cluster_specs = [
            (600, 0),
            (300, 0.05),
            (250, 0.22),
            (15, 0.1),
            (9, 0.2),
            (300, 9),
        ]
        clusters = [
            rng.choice([-1, 1], 32) + rng.normal(0, noise, (size, 32))
            for size, noise in cluster_specs
        ]
        vectors = rng.permutation(np.vstack(clusters)).astype(np.float32)
        labels = np.zeros(len(vectors), int)
        assert to_multiset(self.groups(table, vectors, labels)) == to_multiset(
            cluster_by_cosine(vectors, labels)
        )

    def test_exact_duplicates_do_not_mask_links_between_nearby_vectors(self, table):
        duplicate, *other_axes = np.eye(41)
        near, far = (
            [
                math.cos(angle) * duplicate + math.sin(angle) * axis
                for axis in other_axes
            ]
            for angle in (0.1, 0.47)
        )
        vectors = np.vstack([near, far, np.tile(duplicate, (20_000, 1))]).astype(
            np.float32
        )
        groups_df = self.groups(table, vectors, np.zeros(len(vectors), int))
        assert_rows(
            groups_df.groupBy("component_id", "n_links").count(),
            (0, 20_040, 40),
            (0, 1, 40),
            (0, 20_039, 20_000),
        )

    def test_counts_each_duplicate_as_a_link_in_small_and_dense_clusters(self, table):
        rng = np.random.default_rng(5)
        clusters = [
            rng.choice([-1, 1], 32) + rng.normal(0, 0.25, (size, 32))
            for size in (120, 5, 2, 1)
        ]
        distinct = np.vstack(clusters).astype(np.float32)
        vectors = rng.permutation(
            np.repeat(distinct, rng.integers(1, 9, len(distinct)), axis=0)
        )
        labels = rng.integers(2, size=len(vectors))
        assert to_multiset(self.groups(table, vectors, labels)) == to_multiset(
            cluster_by_cosine(vectors, labels)
        )

    def test_near_duplicate_cluster_does_not_cause_premature_convergence(self, table):
        rng = np.random.default_rng(6)
        originals = rng.normal(size=(200, 128))
        cluster = 1 + rng.normal(0, 0.01, (4000, 128))
        vectors = np.vstack(
            [originals, originals + rng.normal(0, 0.33, originals.shape), cluster]
        ).astype(np.float32)
        labels = np.zeros(len(vectors), int)
        groups_df = self.groups(
            table, vectors, labels, partitions=1, neighbours=2, most_neighbours=4
        ).where("vec_id < 400")

        expected = sum(
            links for _, links, _, _ in cluster_by_cosine(vectors[:400], labels[:400])
        )
        assert sum(row.n_links for row in groups_df.collect()) >= 0.97 * expected > 300

    def test_finds_all_links_of_dense_clusters_among_many_smaller_clusters(self, table):
        rng = np.random.default_rng(12)
        originals = np.repeat(
            rng.normal(size=(1402, 48)), [24] * 2 + [6] * 1400, axis=0
        )
        vectors = (originals + rng.normal(0, 0.001, originals.shape)).astype(np.float32)
        groups_df = self.groups(table, vectors, np.zeros(len(vectors), int))
        assert_rows(groups_df.groupBy("n_links").count(), (23, 48), (5, 8400))

    def test_skips_pairwise_comparison_for_long_chain_between_dense_clusters(
        self, table, monkeypatch
    ):
        rng = np.random.default_rng(7)
        chain = [np.eye(64)[0]]
        for direction in rng.normal(size=(299, 64)):
            direction -= (direction @ chain[-1]) * chain[-1]
            chain.append(
                math.cos(0.22) * chain[-1]
                + math.sin(0.22) * direction / np.linalg.norm(direction)
            )
        clusters = [
            endpoint + rng.normal(0, 0.002, (60, 64))
            for endpoint in (chain[0], chain[-1])
        ]
        vectors = np.vstack([chain, *clusters]).astype(np.float32)
        labels = np.zeros(len(vectors), int)
        cluster_sizes = []
        count_links = embedding_dedup._count_links

        def count_links_spy(members_df, min_cosine):
            cluster_sizes.extend(
                size for _, size in members_df.groupBy("crowd").count().collect()
            )
            return count_links(members_df, min_cosine)

        monkeypatch.setattr(embedding_dedup, "_count_links", count_links_spy)
        assert to_multiset(self.groups(table, vectors, labels)) == to_multiset(
            cluster_by_cosine(vectors, labels)
        )
        assert 120 < sum(cluster_sizes) < 160

    def test_single_link_merges_two_large_clusters(self, table):
        angles = np.repeat([0.003, 0, 0.381, 0.378], [1, 1999, 1999, 1])
        noise = np.random.default_rng(9).normal(0, 0.0005, (len(angles), 62))
        vectors = np.column_stack([np.cos(angles), np.sin(angles), noise]).astype(
            np.float32
        )
        groups_df = self.groups(
            table, vectors, np.zeros(len(vectors), int), partitions=1
        )

        assert_rows(
            groups_df.groupBy("component_id", "n_links").count(),
            (0, 1999, 3998),
            (0, 2000, 2),
        )
        assert_rows(
            groups_df.where("n_links = 2000").select("vec_id", "kept"),
            (0, True),
            (3999, False),
        )

    def test_counts_cross_cluster_links_once_per_duplicate_within_label(
        self, table, monkeypatch
    ):
        monkeypatch.setattr(embedding_dedup, "TILE_VECTORS", 100)
        rng = np.random.default_rng(10)
        cluster_sizes = [700, 1, 500, 40, 30, 300, 45, 1]
        angles = [
            0.475 * index + np.r_[-0.05, np.zeros(size), 0.05]
            for index, size in enumerate(cluster_sizes)
        ]
        angles = np.concatenate(angles)
        distinct = np.column_stack(
            [np.cos(angles), np.sin(angles), rng.normal(0, 0.001, (len(angles), 14))]
        )
        vectors = rng.permutation(
            np.repeat(distinct, rng.integers(2, 4, len(distinct)), axis=0)
        )
        vectors, labels = vectors.astype(np.float32), (
            rng.random(len(vectors)) < 0.2
        ).astype(int)
        assert to_multiset(self.groups(table, vectors, labels)) == to_multiset(
            cluster_by_cosine(vectors, labels)
        )

    def test_link_counts_are_exact_for_cluster_with_zero_centroid(self, table):
        semicircle = np.column_stack(
            [trig_fn(np.arange(150) * math.pi / 150) for trig_fn in (np.cos, np.sin)]
        )
        vectors = np.rint(np.vstack([semicircle, -semicircle]) * 1000)
        labels = np.zeros(300, int)
        assert to_multiset(self.groups(table, vectors, labels)) == to_multiset(
            cluster_by_cosine(vectors, labels)
        )

    def test_recall_audit_detects_missing_links_beyond_neighbour_list_size(
        self, table, monkeypatch, caplog
    ):
        monkeypatch.setattr(
            embedding_dedup,
            "_count_links",
            lambda members_df, _: members_df.selectExpr("vec_id", "50 AS links"),
        )
        with caplog.at_level(logging.WARNING):
            self.groups(
                table,
                1 + np.random.default_rng(11).normal(0, 0.01, (101, 16)),
                np.zeros(101, int),
            )
        assert "recall of 0.5000" in caplog.text

    def test_warns_when_search_reaches_max_rounds(self, table, caplog):
        with caplog.at_level(logging.WARNING):
            self.groups(table, np.eye(2), np.zeros(2, int), most_rounds=1)
        assert "recall" in caplog.text

    def test_handles_duplicate_ids_and_invalid_rows(self, table):
        chain_rows = [
            (5, [1.0, 0.0], 1),
            (4, [10.0, 3.0], 1),
            (3, [1.0, 0.7], 1),
            (3, [1.0, 0.7], 1),
            (3, None, 1),
        ]
        isolated_rows = [
            (6, [1.0, 0.0], 2),
            (7, [1.0, 0.0], None),
            (8, [1.0, 0.0], None),
            (9, [1.0, 0.0, 0.0], 1),
        ]
        isolated_rows += [
            (10 + index, vector, 1) for index, vector in enumerate(INVALID_VECTORS * 2)
        ]
        assert_rows(
            group_similar_embeddings(
                table(
                    [*chain_rows, *isolated_rows, (None, [1.0, 0.0], 1)],
                    EMBEDDINGS_SCHEMA,
                ),
                within="label",
            ),
            *[(3, 1, 3, True), (4, 2, 3, False), (5, 1, 3, False)],
            *((vec_id, 0, vec_id, True) for vec_id, _, _ in isolated_rows),
        )

    def test_empty_input_returns_no_rows(self, table):
        assert_rows(group_similar_embeddings(table([], EMBEDDINGS_SCHEMA)))
