"""Tests for benchmark decontamination, checked against an in-memory n-gram index."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from barwright.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    mark_contamination,
)
from barwright.llm.queries import benchmark_overlap
from barwright.llm.tables import read_corpus_table
from tests.comparison import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    get_executed_plan,
    generate_prose,
    with_conflicting_columns,
)


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def compute_expected_overlap(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index, result = defaultdict(set), []
    for item_id, text in items:
        tokens = tokenize_words(text)
        for start in range(max(len(tokens) - 9, bool(tokens))):
            ngram_index[tokens[start : start + 10]].add(item_id)
    ngram_sizes = {len(ngram) for ngram in ngram_index}
    for doc_id, text in rows:
        tokens = tokenize_words(text)
        hit_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for start in range(len(tokens) - size + 1):
                if tokens[start : start + size] in ngram_index:
                    hit_positions.update(range(start, start + size))
                    item_ids |= ngram_index[tokens[start : start + size]]
        result.append(
            (
                doc_id,
                len(tokens),
                len(hit_positions),
                sorted(map(str, item_ids - {None})),
            )
        )
    return sorted(result)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("max_index_bytes", [1 << 20, 400])
def test_overlap_matches_reference_with_single_or_multiple_passes(
    spark, max_index_bytes
):
    rng = random.Random(1)
    first, second, third = (generate_prose(rng, 5) for _ in range(3))
    items = [
        (2, first),
        (10, first),
        (10, second),
        (None, third),
        (4, "Tiny_item"),
        (5, "É1"),
        (6, None),
        (7, "?!"),
    ]
    texts = [
        f"{generate_prose(rng, 2)} {first.upper().replace(' ', ' - ')}",
        second[:90] + third,
        "a tiny",
        "item b",
    ]
    texts += [
        "tiny item, TINY ITEM",
        "É1 é1",
        generate_prose(rng, 9000) + second,
        *EDGE_CASE_TEXTS,
    ]
    rows = list(enumerate(texts))
    marked_df = mark_contamination(
        make_documents_df(spark, rows).coalesce(1),
        make_benchmark_df(spark, items * 2),
        10,
        max_index_bytes,
    )
    assert values(
        marked_df, "doc_id", "n_words", "n_hit", "item_ids"
    ) == compute_expected_overlap(rows, items)


def test_handles_ngram_skew_in_both_documents_and_benchmark(spark):
    prompt = "answer the following question with one of the letters below "
    items = [(n, f"{prompt}q{n}") for n in range(2000)] + [(-1, "na " * 20_000)]
    rows = [
        (1, prompt * 2000),
        (2, "Na, " * 50_000),
        (3, f"{prompt}q7"),
        (4, "na " * 9),
    ]
    marked_df = mark_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert values(
        marked_df, "doc_id", "n_words", "n_hit", "item_ids"
    ) == compute_expected_overlap(rows, items)


def test_removes_contaminated_spans_or_documents(spark):
    rows = [
        (1, "Before é: the, SECRET answer! After"),
        (None, "clean"),
        (2, None),
        (2, None),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows), "n_hit")
    benchmark = make_benchmark_df(spark, [(1, "the secret answer")])
    redacted_df = remove_contaminated_spans(docs, benchmark)
    filtered_df = drop_contaminated(docs, benchmark)
    assert values(redacted_df, "text") == [None, None, "Before é: ! After", "clean"]
    assert filtered_df.columns == docs.columns and values(filtered_df, "doc_id") == [
        None,
        2,
        2,
    ]
    assert_conflicting_columns_preserved(redacted_df)
    assert "Exchange" not in get_executed_plan(filtered_df)


def test_handles_empty_tables(spark):
    assert values(
        mark_contamination(
            make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
        ),
        "n_hit",
    ) == [0]
    assert (
        mark_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )


def test_sample_documents_match_reference(spark, sample_dir):
    rows = values(read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text")
    items = values(read_corpus_table(spark, sample_dir, "benchmark"), "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in compute_expected_overlap(rows, items)
    ]
    assert (
        sorted(map(tuple, benchmark_overlap(spark, sample_dir).collect())) == expected
    )
