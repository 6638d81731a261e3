"""Tests that encoding matches SentencePiece and that decoding restores the original text."""

import os
import random
from pathlib import Path

import pytest
import sentencepiece

from barwright.llm import pieces
from barwright.llm.tables import read_corpus_table
from tests.comparison import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)

TOKENIZER_EDGE_CASES = [
    *EDGE_CASE_TEXTS,
    "  two  spaces\r\n\tand" + " " * 90 + "many ",
    "<s> <0x41> </s> <unk> 12345 ﬁ \U0010ffff",
    generate_prose(random.Random(1), 200).replace(" ", ""),
    generate_prose(random.Random(2), 9000),
]


@pytest.fixture(scope="module")
def model(spark):
    return pieces.load_model(spark)


@pytest.fixture(scope="module")
def original():
    path = Path(os.environ[pieces.MODEL_FOLDER_VARIABLE], pieces.DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=str(path))


@pytest.fixture(scope="module")
def rows(spark, sample_dir):
    return list(
        enumerate(
            TOKENIZER_EDGE_CASES
            + values(read_corpus_table(spark, sample_dir, "documents"), "text")
        )
    )


def test_token_ids_match_sentencepiece_without_dropout(spark, model, original, rows):
    actual = values(
        pieces.encode(make_documents_df(spark, rows), model, dropout=0),
        "doc_id",
        "token_ids",
    )
    assert actual == [
        (doc_id, None if text is None else original.encode(text))
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("dropout", [0.1, 0.6, 1])
def test_round_trip_is_lossless_with_dropout(spark, model, original, rows, dropout):
    rows = [*rows, (len(rows), "▁a ▁ b▁")]
    encoded_df = pieces.encode(make_documents_df(spark, rows), model, dropout)
    assert values(pieces.decode(encoded_df, model), "doc_id", "text") == rows
    for (_, text), (_, token_ids, n_tokens, lossless) in zip(
        rows, values(encoded_df, *encoded_df.columns)
    ):
        assert (
            lossless
            and n_tokens == len(token_ids or [])
            and (not text or original.decode(token_ids) == text)
        )


def test_token_count_with_dropout_matches_sentencepiece_sampling(
    spark, model, original
):
    text = TOKENIZER_EDGE_CASES[-1]
    expected = len(original.encode(text, enable_sampling=True, alpha=0.2))
    assert expected > 1.05 * len(original.encode(text))
    encoded_df = pieces.encode(make_documents_df(spark, [(1, text)]), model, 0.2)
    assert encoded_df.first().n_tokens == pytest.approx(expected, rel=0.01)


def test_token_ids_depend_on_seed_and_document_but_not_partitioning(spark, model):
    docs_df = make_documents_df(
        spark, [(n, generate_prose(random.Random(3), 20)) for n in range(12)]
    )
    baseline = values(pieces.encode(docs_df.coalesce(1), model, seed=1), "token_ids")
    assert baseline == values(
        pieces.encode(docs_df.repartition(5), model, seed=1), "token_ids"
    )
    assert (
        len(
            {
                tuple(token_ids)
                for token_ids in baseline
                + values(pieces.encode(docs_df, model, seed=2), "token_ids")
            }
        )
        == 24
    )


def test_handles_edge_case_rows(spark, model):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, "same words")] * 2), "token_ids"
    )
    encoded_df = pieces.encode(docs_df, model, 0.5)
    assert encoded_df.select("token_ids").distinct().count() == 1
    assert_conflicting_columns_preserved(pieces.decode(encoded_df, model))
    assert pieces.encode(make_documents_df(spark, []), model).collect() == []
    malformed_df = spark.createDataFrame(
        [(1, [1, None, 258, 2])], "doc_id long, token_ids array<int>"
    )
    assert values(pieces.decode(malformed_df, model), "text") == [
        "\N{REPLACEMENT CHARACTER}"
    ]
