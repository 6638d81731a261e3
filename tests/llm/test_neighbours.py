"""Tests for approximate nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from barwright.llm.neighbours import build_index, prune_candidate_pairs
from barwright.llm.queries import nearest_embeddings
from barwright.llm.tables import read_corpus_table
from tests.comparison import values
from tests.llm.corpus import with_conflicting_columns

COLUMNS = ("query_id", "rank", "vec_id", "score")


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def find_nearest_brute_force(vectors: np.ndarray, query_ids: range) -> list[tuple]:
    result = []
    for query_id in query_ids:
        distances = np.sqrt(np.square(vectors[query_id] - vectors).sum(axis=1))
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable").tolist()
            if vec_id != query_id
        ][:10]
        result += [
            (query_id, rank, vec_id, distances[vec_id])
            for rank, vec_id in enumerate(nearest_ids, 1)
        ]
    return result


def compute_recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Return the fraction of expected neighbours found with an exactly matching score."""
    actual_set, expected_set = (
        {(query_id, vec_id, score) for query_id, _, vec_id, score in rows}
        for rows in (actual, expected)
    )
    return len(actual_set & expected_set) / len(expected_set)


def test_recall_on_clustered_vectors_with_many_duplicates(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 70))[rng.integers(40, size=3000)] + 0.3 * rng.normal(
        size=(3000, 70)
    )
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    expected = find_nearest_brute_force(vectors, range(0, 3000, 20))
    index = build_index(embeddings_df, max_sample_rows=1500)
    queries_df = embeddings_df.where("vec_id % 20 = 0")
    assert index.list_sizes.sum() == 3000 and index.probes < len(index.list_sizes) / 2
    assert (
        compute_recall(
            values(index.search(queries_df, cell_rows=40), *COLUMNS), expected
        )
        >= 0.95
    )
    assert values(index.exact_search(queries_df), *COLUMNS) == expected
    assert index.recall(queries_df) >= 0.95


def test_distant_candidate_is_pruned_after_first_block():
    query = np.zeros((1, 64))
    candidates = np.zeros((2, 64))
    candidates[0], candidates[1, :16] = 0.12, 0.24
    blocks = np.split(query, 4, axis=1), np.split(candidates, 4, axis=1)
    assert prune_candidate_pairs(*blocks, np.ones(1), 10, 2.1)[1].tolist() == [0]
    assert prune_candidate_pairs(*blocks, np.ones(1), 10, math.inf)[1].tolist() == [
        0,
        1,
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 1.0]),
        (0, [1.0, 1.0]),
        (2, [1.0, 2.0]),
        (1, [1.0, 0.0]),
        (1, [5.0, 5.0]),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    )
    embeddings_df = with_conflicting_columns(embeddings_df, "vector", "blocks", "score")
    actual = values(build_index(embeddings_df).search(embeddings_df), *COLUMNS)
    assert actual == [
        (0, 1, 1, 1),
        (0, 2, 2, 1),
        (1, 1, 0, 1),
        (1, 2, 2, 2),
        (2, 1, 0, 1),
        (2, 2, 1, 2),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_no_candidates(spark, rows):
    rows = make_embeddings_df(spark, rows)
    assert build_index(rows).search(rows).collect() == []


def test_recall_on_sample_embeddings(spark, sample_dir):
    ids, vectors = zip(
        *values(
            read_corpus_table(spark, sample_dir, "embeddings"), "vec_id", "embedding"
        )
    )
    assert ids == tuple(range(len(ids)))
    expected = find_nearest_brute_force(np.array(vectors), range(0, len(ids), 100))
    assert (
        compute_recall(
            values(nearest_embeddings(spark, sample_dir), *COLUMNS), expected
        )
        >= 0.9
    )
