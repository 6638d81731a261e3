"""Tests for sentence-span deduplication against a brute-force reference."""

import random
import re
from itertools import accumulate

import pytest
from pyspark.sql.functions import spark_partition_id

from barwright.llm.queries import repeated_sentences
from barwright.llm.sentence_spans import find_duplicate_spans, remove_repeated_sentences
from barwright.llm.tables import read_corpus_table
from tests.comparison import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
    generate_words,
)


def tokenize_sentences(text: str) -> list[list[bytes]]:
    """Split text into sentences, each a list of words with their trailing whitespace."""
    sentences, sentence_ended = [], True
    for word, whitespace in re.findall(r"(\S+)(\s*)", text, re.ASCII):
        sentences += [[]] * sentence_ended
        sentences[-1].append((word + whitespace).encode())
        sentence_ended = "\n" in whitespace or bool(
            re.search(r"""[.!?]["')\]]?\Z""", word)
        )
    return sentences


def compute_expected_spans(sentences: list[list[bytes]]) -> list[tuple[int, int]]:
    boundaries = [0, *accumulate(map(len, sentences))]
    spans = set()
    for start_sentence, span_start in enumerate(boundaries):
        has_span = False
        for end_sentence in range(start_sentence + 1, len(boundaries)):
            is_full_span = (
                end_sentence - start_sentence >= 3
                and boundaries[end_sentence] - span_start >= 10
            )
            if is_full_span or (
                boundaries[end_sentence] - span_start >= 20 and not has_span
            ):
                has_span = True
                spans.add((span_start, boundaries[end_sentence]))
            if is_full_span:
                break
    word_lengths = [len(word.strip()) for sentence in sentences for word in sentence]
    windows_with_span = {
        window_start
        for span_start, span_end in spans
        for window_start in range(span_end - 49, span_start)
    }
    for window_start in set(range(len(word_lengths) - 49)) - windows_with_span:
        span_start = max(
            range(window_start, window_start + 31), key=word_lengths.__getitem__
        )
        spans.add((span_start, span_start + 20))
    return sorted(spans)


def deduplicate_brute_force(
    rows: list[tuple[int, str | None]],
) -> list[tuple[int, str | None]]:
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        sentences, duplicate_indices = tokenize_sentences(text or ""), set()
        words = [word for sentence in sentences for word in sentence]
        for start, end in compute_expected_spans(sentences):
            span = tuple(word.strip().lower() for word in words[start:end])
            duplicate_indices.update(range(start, end) if span in seen else ())
            seen.add(span)
        deduped_text = b"".join(
            word for n, word in enumerate(words) if n not in duplicate_indices
        ).decode()
        result.append(
            (doc_id, text and re.match(r"\s*", text, re.ASCII)[0] + deduped_text)
        )
    return result


def test_keeps_only_first_occurrence_of_each_span(spark):
    rng = random.Random(1)
    passage = generate_prose(rng, 6)
    unpunctuated = " ".join(generate_words(rng, 60))
    long_text = generate_prose(rng, 8000)
    texts = [
        f"{generate_prose(rng, 2)}\n{passage} {generate_prose(rng, 2)}"
        for _ in range(100)
    ]
    texts += [
        f"  {passage.upper()}".replace(" ", " \t"),
        f"{generate_prose(rng, 4)} " * 3,
        long_text,
        long_text + " The end",
    ]
    texts += (
        [f"{generate_prose(rng, 1)}\n{unpunctuated}\n" for _ in range(2)]
        + ['No. "Yes!" (No.) '] * 2
        + EDGE_CASE_TEXTS * 2
    )
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    actual = values(
        remove_repeated_sentences(make_documents_df(spark, rows)), "doc_id", "text"
    )
    assert actual == deduplicate_brute_force(rows)
    combined_text = "".join(text or "" for _, text in actual)
    assert (
        combined_text.count(unpunctuated) == 1
        and combined_text.count(passage) <= 1
        and combined_text.count('"Yes!"') == 2
    )


def test_deduplicates_fifty_word_passages_regardless_of_sentence_boundaries(spark):
    rng = random.Random(3)

    def generate_sparsely_punctuated_text(n_words: int) -> str:
        return " ".join(
            word + "." * (rng.random() < 0.04) for word in generate_words(rng, n_words)
        )

    passages = [generate_sparsely_punctuated_text(50) for _ in range(150)] * 2
    rows = [
        (
            n,
            f"{generate_sparsely_punctuated_text(n % 31)} {passage} {generate_sparsely_punctuated_text(n % 29)}",
        )
        for n, passage in enumerate(passages)
    ]
    actual = values(
        remove_repeated_sentences(make_documents_df(spark, rows)), "doc_id", "text"
    )
    assert actual == deduplicate_brute_force(rows) and actual[:150] == rows[:150]
    assert not any(passages[doc_id] in text for doc_id, text in actual[150:])


@pytest.mark.parametrize("text", [None, "", " ", "word"])
def test_table_without_spans_is_unchanged(spark, text):
    assert values(
        remove_repeated_sentences(make_documents_df(spark, [(1, text)])),
        "text",
        "n_removed",
    ) == [(text, 0)]


@pytest.mark.parametrize(
    "crowd", [("id", "7 AS variant"), ("least(id, 1) AS id", "hash(id) AS variant")]
)
def test_rows_with_skewed_text_or_id_are_spread_across_partitions(spark, crowd):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spans_df = session.range(4000).selectExpr(
        *crowd, "id DIV 4000 AS hash", "30 AS words", "false AS again"
    )
    partition_sizes = [
        size
        for _, size in find_duplicate_spans(spans_df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 3999 and max(partition_sizes) < 1200


def test_handles_edge_case_rows(spark):
    text = generate_prose(random.Random(2), 5)
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, text), (4, text), (4, text), (5, None)]),
        "n_removed",
    )
    deduped_df = remove_repeated_sentences(docs_df)
    assert values(deduped_df, "doc_id", "text") == [
        (None, ""),
        (4, text),
        (4, text),
        (5, None),
    ]
    assert_conflicting_columns_preserved(deduped_df)
    assert remove_repeated_sentences(make_documents_df(spark, [])).collect() == []


def test_matches_brute_force_on_sample_documents(spark, sample_dir):
    rows = values(read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text")
    assert values(
        repeated_sentences(spark, sample_dir), "doc_id", "text"
    ) == deduplicate_brute_force(rows)
