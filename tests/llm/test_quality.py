"""Tests for importance resampling: held-out accuracy, sample size and sampling distribution."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, floor, max_by

from barwright.llm.quality import Resampler, fit_resampler
from barwright.llm.tables import read_corpus_table
from tests.comparison import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_held_out_accuracy(spark, sample_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scored_df = fit_resampler(docs_df, labels_df.where("doc_id % 2 = 0")).score(docs_df)
    held_out_by_quality = scored_df.join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    ).groupBy("quality")
    keep_rates = dict(held_out_by_quality.agg(avg(col("kept").cast("int"))).collect())
    assert keep_rates[1] >= 0.97 and keep_rates[0] <= 0.15


@pytest.mark.parametrize("k", [0, 1, 137, 300, 999])
def test_selects_exactly_top_k_by_sample_key(spark, k):
    docs_df = make_documents_df(
        spark, [(n, generate_prose(random.Random(n % 7), 2)) for n in range(300)]
    )
    scored_df = fit_resampler(
        docs_df, make_labels_df(spark, [(0, 1), (1, 0)]), k=k
    ).score(docs_df.repartition(3))
    assert [
        is_kept for _, is_kept in reversed(values(scored_df, "sample_key", "kept"))
    ] == [n < k for n in range(300)]


def test_selection_probability_is_proportional_to_weight(spark):
    docs_df = make_documents_df(
        spark, [(n, "two words" if n % 2 else "one") for n in range(6000)]
    )
    scored_df = Resampler(np.full(16, math.log(3) / 2), 0.0, seed=5).score(docs_df)
    top_per_pair_df = scored_df.groupBy(floor(col("doc_id") / 2)).agg(
        max_by(col("doc_id") % 2, "sample_key").alias("odd")
    )
    assert np.mean(values(top_per_pair_df, "odd")) == pytest.approx(3 / 4, abs=0.025)


@pytest.mark.parametrize(
    "labels", [[], [(None, 1), (3, None)], [(3, 1), (3, 1), (99, 0)]]
)
def test_handles_edge_case_rows_and_uninformative_labels(spark, labels):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (None, "no id")]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "kept", "log_weight"
    )
    selected_df = fit_resampler(docs_df, make_labels_df(spark, labels)).select(docs_df)
    assert selected_df.columns == docs_df.columns and values(selected_df, "doc_id") == [
        None,
        3,
        3,
        4,
        5,
        6,
        7,
    ]
    assert_conflicting_columns_preserved(selected_df)


def test_no_documents(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        fit_resampler(docs_df, make_labels_df(spark, [(1, 1)])).score(docs_df).collect()
        == []
    )
