"""Tests for the corpus pipeline, covering injected defects, edge-case rows and reruns."""

import os
import random

import pytest

import corpus_pipeline
from barwright.llm import pieces
from tests.comparison import get_parquet_mtimes, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    replace_random_words,
    generate_prose,
    with_conflicting_columns,
)


def write_tables(spark, folder, docs_df, labels, benchmark_items) -> str:
    docs_df.write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        str(folder / "labels.parquet")
    )
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


def test_stages_remove_injected_defects_and_rerun_skips_completed_stages(
    spark, tmp_path, folder
):
    rng = random.Random(1)
    clean_texts = [generate_prose(rng, 30) for _ in range(80)]
    benchmark_text = generate_prose(rng, 3)
    unique_text = generate_prose(rng, 30)
    low_quality_texts = [
        generate_prose(rng, 9).upper().replace(" ", "!! ") for _ in range(8)
    ]
    injected_texts = [
        clean_texts[0],
        replace_random_words(rng, clean_texts[1], 3),
        f"{unique_text}\n{clean_texts[2][:400]}",
        f"{generate_prose(rng, 30)} {benchmark_text}",
    ]
    docs_df = make_documents_df(
        spark, enumerate(clean_texts + low_quality_texts + injected_texts)
    ).selectExpr("*", "bigint(length(text)) AS n_chars")
    data_dir = write_tables(
        spark,
        tmp_path,
        docs_df,
        [(n, int(n < 80)) for n in range(0, 88, 2)],
        [(1, benchmark_text)],
    )

    decoded_df = pieces.decode(
        corpus_pipeline.run(spark, data_dir, folder), pieces.load_model(spark)
    )
    expected = [*enumerate(clean_texts), (90, f"{unique_text}\n")]
    assert values(decoded_df, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in expected
    ]

    mtimes = get_parquet_mtimes(folder)
    assert (
        corpus_pipeline.run(spark, data_dir, folder).count() == 81
        and get_parquet_mtimes(folder) == mtimes
    )


def test_rerun_recomputes_stages_with_changed_inputs(
    spark, tmp_path, folder, monkeypatch, capsys
):
    texts = [generate_prose(random.Random(seed), 20) for seed in range(4)]
    data_dir = write_tables(
        spark, tmp_path, make_documents_df(spark, enumerate(texts[:3])), [], []
    )
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda _: spark)

    def run_and_get_ids_and_attempts() -> tuple[list[int], list[int]]:
        corpus_pipeline.main(["--data", data_dir, "--out", folder])
        attempts = [
            len(os.listdir(f"{folder}/{name}")) for name, _ in corpus_pipeline.STAGES
        ]
        return (
            values(spark.read.parquet(capsys.readouterr().out.strip()), "doc_id"),
            attempts,
        )

    assert run_and_get_ids_and_attempts() == ([0, 1, 2], [1, 1, 1, 1, 1])
    make_documents_df(spark, [(1, texts[1])]).toDF("item_id", "text").write.parquet(
        f"{data_dir}/benchmark.parquet", "append"
    )
    assert run_and_get_ids_and_attempts() == ([0, 2], [1, 1, 1, 2, 2])
    make_documents_df(spark, [(3, texts[3])]).write.parquet(
        f"{data_dir}/documents.parquet", "append"
    )
    assert run_and_get_ids_and_attempts() == ([0, 2, 3], [2, 2, 2, 3, 3])


def test_every_stage_handles_edge_case_rows(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "x")]
    docs_df = make_documents_df(spark, rows).selectExpr("*", "bigint(null) AS n_chars")
    docs_df = with_conflicting_columns(docs_df, "kept", "n_removed", "n_hit")
    data_dir = write_tables(spark, tmp_path, docs_df, [(None, None)], [(None, None)])
    for (_, stage), expected_count in zip(
        corpus_pipeline.STAGES, (7, 9, 10, 10, 10), strict=True
    ):
        result_df = stage(spark, docs_df, data_dir)
        assert result_df.count() == expected_count
        assert (
            result_df.dtypes == docs_df.dtypes
            or stage is corpus_pipeline.encode_documents
        )
        assert_conflicting_columns_preserved(result_df)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_output_is_empty_without_valid_documents(spark, tmp_path, rows):
    assert (
        corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, make_documents_df(spark, rows), [], [])
        ).collect()
        == []
    )
