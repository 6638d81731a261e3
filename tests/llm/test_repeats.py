"""Tests for suffix-array deduplication against a brute-force sliding-window reference."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barwright.llm.queries import repeated_bytes
from barwright.llm.repeats import combine_matches, find_maximal_repeats, remove_repeats
from barwright.llm.suffix_array import RepeatTree
from barwright.llm.tables import read_corpus_table
from barwright.llm.texts import Texts
from tests.comparison import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    replace_random_words,
    generate_prose,
    with_conflicting_columns,
)

SHORT_TEXTS = st.text("ab\n\0", max_size=40).map(str.encode)
PASSAGES = st.lists(st.tuples(st.integers(0, 3), SHORT_TEXTS), min_size=1, max_size=6)


def compute_expected_removed_runs(
    rows: list[tuple[int, bytes]], min_length: int
) -> list[list[tuple[int, int]]]:
    first_doc_by_window = {}
    for doc_id, text in sorted(rows):
        for start in range(len(text) - min_length + 1):
            first_doc_by_window.setdefault(text[start : start + min_length], doc_id)
    runs = []
    for doc_id, text in rows:
        mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if first_doc_by_window[text[start : start + min_length]] < doc_id:
                mask[start : start + min_length] = b"x" * min_length
        runs.append([run.span() for run in re.finditer(b"x+", mask)])
    return runs


def find_maximal_repeats_brute_force(
    texts: list[bytes], min_length: int
) -> dict[bytes, set]:
    occurrences = defaultdict(set)
    for text_index, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                occurrences[text[start:end]].add((text_index, start))

    def has_distinct_contexts(positions: set, offset: int) -> bool:
        return (
            len(
                {
                    (
                        texts[n][pos + offset]
                        if 0 <= pos + offset < len(texts[n])
                        else (n, pos)
                    )
                    for n, pos in positions
                }
            )
            > 1
        )

    return {
        repeat: positions
        for repeat, positions in occurrences.items()
        if has_distinct_contexts(positions, -1)
        and has_distinct_contexts(positions, len(repeat))
    }


@settings(max_examples=300, deadline=None)
@given(PASSAGES, st.integers(1, 5))
def test_repeat_tree_finds_all_maximal_repeats_and_occurrences(rows, min_length):
    ids, texts = zip(*rows)
    tree = RepeatTree(Texts(pa.array(texts)), np.array(ids), min_length)
    actual = {}
    for size, low, high in zip(tree.length, tree.low, tree.high):
        repeat = texts[tree.passage[low]][tree.place[low] :][:size]
        actual[repeat] = set(
            zip(tree.passage[low:high].tolist(), tree.place[low:high].tolist())
        )
    assert actual == find_maximal_repeats_brute_force(texts, min_length)

    masks = [bytearray(len(text)) for text in texts]
    for suffix, size in zip(*tree.later_occurrences()):
        masks[tree.passage[suffix]][tree.place[suffix] : tree.place[suffix] + size] = (
            b"x" * size
        )
    assert [
        [run.span() for run in re.finditer(b"x+", mask)] for mask in masks
    ] == compute_expected_removed_runs(rows, min_length)


@pytest.mark.parametrize("length, tiles_per_block", [(50, 64), (50, 2), (12, 4)])
def test_removal_is_exact_regardless_of_block_salting(spark, length, tiles_per_block):
    rng = random.Random(1)
    shared_text = generate_prose(rng, 2)
    base_text = generate_prose(rng, 12)
    long_text = generate_prose(rng, 7000)
    texts = [
        f"{generate_prose(rng, 2)} {shared_text} {generate_prose(rng, 1)}"
        for _ in range(90)
    ]
    texts += [
        replace_random_words(rng, base_text, rng.randint(0, 3)) for _ in range(80)
    ]
    texts += [
        long_text,
        long_text[5000:],
        replace_random_words(rng, long_text, 30),
        "ab" * 9000,
        "xab" + "ab" * 40,
        shared_text[:49],
        shared_text[:50],
    ]
    texts += [text or "" for text in EDGE_CASE_TEXTS] * 2
    rows = list(
        zip(rng.sample(range(-99, 999), len(texts)), (text.encode() for text in texts))
    )

    deduped_df = remove_repeats(
        spark.createDataFrame(rows, "doc_id long, text binary"), length, tiles_per_block
    )
    actual = {row.doc_id: row for row in deduped_df.collect()}
    for (doc_id, text), runs in zip(rows, compute_expected_removed_runs(rows, length)):
        assert [tuple(span) for span in actual[doc_id].removed_spans] == runs
        assert (
            len(actual[doc_id].text) + actual[doc_id].n_removed
            == actual[doc_id].n_bytes
            == len(text)
        )


@pytest.mark.parametrize("held_windows, most_left", [(10_000, 20), (64, 20), (8, 2000)])
def test_combine_matches_deduplicates_first_occurrences_across_blocks(
    held_windows, most_left
):
    windows = [bytes([n]) for n in range(20)]
    ids = random.Random(6).sample(range(100), 100)
    blocks = [
        pa.record_batch({"id": [doc_id] * 20, "place": range(20), "window": windows})
        for doc_id in ids
    ]
    actual = [
        row
        for batch in combine_matches(blocks, held_windows)
        for row in batch.to_pylist()
    ]
    assert sorted((row["id"], row["place"]) for row in actual) == [
        (n, pos) for n in range(100) for pos in range(20)
    ]
    assert [row["window"] for row in actual if row["id"] == 0] == windows
    assert sum(row["window"] is not None for row in actual) <= most_left


def test_repeat_group_includes_non_adjacent_occurrences(spark):
    passage = generate_prose(random.Random(2), 4).replace("ñ", "n").replace("ö", "o")
    repeats_df = find_maximal_repeats(
        make_documents_df(spark, [(n, f"{'#' * n}{n}{passage}{n}") for n in range(5)])
    )
    assert values(repeats_df, "doc_id", "start", "length") == [
        (n, n + 1, len(passage)) for n in range(5)
    ]
    assert len(set(values(repeats_df, "repeat_id"))) == 1


def test_repeat_group_is_complete_when_salted_across_blocks(spark):
    passage = "".join(random.Random(5).choices("abcdefgh ", k=200))
    repeats_df = find_maximal_repeats(
        make_documents_df(spark, [(n, f"{n % 10}{passage}{n % 7}") for n in range(600)])
    )
    passage_repeats_df = repeats_df.where("length = 200")
    assert values(passage_repeats_df, "doc_id", "start") == [(n, 1) for n in range(600)]
    assert len(set(values(passage_repeats_df, "repeat_id"))) == 1


def test_handles_edge_case_rows(spark):
    text, other_text = (generate_prose(random.Random(seed), 4) for seed in (3, 4))
    rows = [
        (None, text),
        (7, text),
        (7, text),
        (7, other_text),
        (8, None),
        (9, ""),
        (10, "é" + other_text),
        (3, "à" + other_text),
    ]
    deduped_df = remove_repeats(
        with_conflicting_columns(make_documents_df(spark, rows), "n_bytes")
    )
    expected = [
        (None, ""),
        (3, "à" + other_text),
        (7, ""),
        (7, text),
        (7, text),
        (8, None),
        (9, ""),
        (10, "é"),
    ]
    assert values(deduped_df, "doc_id", "text") == expected
    assert_conflicting_columns_preserved(deduped_df)
    assert (
        remove_repeats(make_documents_df(spark, [])).collect()
        == find_maximal_repeats(make_documents_df(spark, [])).collect()
        == []
    )


def test_partially_matched_multibyte_character_is_fully_removed(spark):
    deduped_df = remove_repeats(
        make_documents_df(spark, [(1, "q" * 60 + "éa"), (2, "q" * 60 + "èb")])
    )
    assert values(deduped_df.where("doc_id = 2"), "text", "n_removed") == [("b", 61)]


def test_matches_brute_force_on_sample_documents(spark, sample_dir):
    rows = [
        (row.doc_id, row.text.encode())
        for row in read_corpus_table(spark, sample_dir, "documents").collect()
    ]
    expected = []
    for (doc_id, text), runs in zip(rows, compute_expected_removed_runs(rows, 50)):
        deduped_text = bytearray(text)
        for start, end in reversed(runs):
            del deduped_text[start:end]
        expected.append(
            (
                doc_id,
                len(text),
                len(text) - len(deduped_text),
                len(runs),
                hashlib.sha256(deduped_text).hexdigest(),
            )
        )
    assert sorted(map(tuple, repeated_bytes(spark, sample_dir).collect())) == sorted(
        expected
    )
