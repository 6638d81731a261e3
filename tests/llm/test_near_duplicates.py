"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from barwright.llm.near_duplicates import (
    drop_near_duplicates,
    min_max_signatures,
    near_duplicate_groups,
)
from barwright.llm.queries import near_duplicates
from barwright.llm.tables import read_corpus_table
from tests.comparison import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    replace_random_words,
    with_conflicting_columns,
    generate_words,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def find_groups_brute_force(rows: list[tuple[int, str | None]]) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        shingles[doc_id] = {
            b" ".join(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, bool(tokens)))
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        min_size, max_size = sorted((len(shingles[a]), len(shingles[b])))
        if min_size and 4 * min_size >= 3 * max_size and b not in groups[a]:
            if 100 * (overlap := len(shingles[a] & shingles[b])) >= 75 * (
                min_size + max_size - overlap
            ):
                groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in shingles
    )


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(generate_words(rng, num_words))


@pytest.mark.parametrize("seed", [1, 2])
def test_large_clusters_chains_and_shared_passages_match_reference(spark, seed):
    rng = random.Random(seed)
    original = generate_text(rng, 100)
    shared_passage = generate_text(rng, 60)
    chain_words = generate_words(rng, 600)
    texts = [replace_random_words(rng, original, rng.randint(0, 5)) for _ in range(250)]
    texts += [
        f"{shared_passage} {generate_text(rng, rng.randint(6, 30))}" for _ in range(200)
    ]
    texts += [replace_random_words(rng, text, 1) for text in texts[-40:]]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 500, 12)]
    texts += ["One two", "one\tTWO ", "one two three", "É", "é", *EDGE_CASE_TEXTS * 2]
    texts += [
        long_text := generate_text(rng, 60_000),
        replace_random_words(rng, long_text, 900),
    ]
    rows = list(zip(rng.sample(range(-50, 5000), len(texts)), texts))
    assert values(
        near_duplicate_groups(make_documents_df(spark, rows)), *COLUMNS
    ) == find_groups_brute_force(rows)


def test_jaccard_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g"),
        (2, "a b c d e f g h"),
        (3, "p q r s t u"),
        (4, "p q r s t u v"),
    ]
    assert values(
        near_duplicate_groups(make_documents_df(spark, rows)), "component_id"
    ) == [1, 1, 3, 4]


def test_signatures_are_unbiased_with_lower_variance_than_standard_minhash():
    hashes = np.random.default_rng(0).integers(1 << 63, size=(8000, 6), dtype=np.uint64)
    left, right = (
        min_max_signatures(s.ravel(), np.arange(0, s.size, 4), 16)
        for s in (hashes[:, :4], hashes[:, 2:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.005)
    assert estimates.var() < 0.9 * (1 / 3) * (2 / 3) / 32


def test_handles_edge_case_rows(spark):
    text = generate_text(random.Random(3), 40)
    rows = [
        (None, text),
        (5, text),
        (5, text),
        (6, text + " more"),
        (7, None),
        (8, None),
    ]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows), "kept", "place")
    )
    assert values(deduped_df, "doc_id", "kept") == [
        (None, "kept"),
        (5, "kept"),
        (7, "kept"),
        (8, "kept"),
    ]
    assert_conflicting_columns_preserved(deduped_df)
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_sample_documents_match_reference(spark, sample_dir):
    rows = values(read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text")
    assert values(
        near_duplicates(spark, sample_dir), *COLUMNS
    ) == find_groups_brute_force(rows)
