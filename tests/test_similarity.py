"""Tests for the correlated ticker search, using a full correlation matrix as the reference."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from barwright import reports
from barwright.operators.components import find_component_roots
from barwright.operators.similarity import (
    Search,
    comovement_groups,
    find_correlated_pairs,
    compute_factor_loadings,
    build_return_profiles,
)
from barwright.sources.schemas import BIGINT, schema_of
from barwright.sources.tables import read_table
from tests.builders import FRIDAY, make_raw_df, raw_row, make_price_series, weekdays
from tests.comparison import values


def returns_to_closes(returns):
    return 20 * np.cumprod([1, *(1 + returns)])


def get_min_node_by_component(nodes, edges):
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.fixture(scope="module")
def returns():
    """Generate returns for independent tickers, pairs near the threshold, a long chain and exact duplicates."""
    noise = np.random.default_rng(3).standard_normal
    ticker_returns = {f"LONE{n:03}": noise(60) for n in range(150)}
    ticker_returns |= {
        f"PAIR{n:03}": ticker_returns[f"LONE{n:03}"] + 0.42 * noise(60)
        for n in range(80)
    }
    factor_a, factor_b = noise(60), noise(60)
    ticker_returns |= {
        f"LINK{n * 7 % 12:03}": np.cos(n / 3) * factor_a + np.sin(n / 3) * factor_b
        for n in range(12)
    }
    ticker_returns |= dict.fromkeys((f"COPY{n:03}" for n in range(15)), noise(60))
    return {ticker: ticker_returns[ticker] / 100 for ticker in sorted(ticker_returns)}


@pytest.fixture(scope="module")
def profiles(spark, returns):
    rows = [
        row
        for ticker, daily_returns in returns.items()
        for row in make_price_series(ticker, returns_to_closes(daily_returns))
    ]
    excluded_rows = (
        make_price_series("FROZEN", [10] * 61)
        + make_price_series("SHORT", range(1, 61))
        + make_price_series("ZERO", [*range(1, 61), 0])
    )
    return build_return_profiles(make_raw_df(spark, rows + excluded_rows))


@pytest.fixture(scope="module")
def true_pairs(returns):
    tickers = list(returns)
    corr_matrix = np.corrcoef(list(returns.values()))
    return {
        (tickers[a], tickers[b]): corr_matrix[a, b]
        for a, b in zip(*np.nonzero(np.triu(corr_matrix >= 0.9, 1)))
    }


def test_profiles_require_complete_non_constant_history(profiles, returns):
    assert values(profiles, "ticker") == list(returns)


def test_profiles_ignore_dates_without_prices(spark):
    priced_rows = make_price_series("A", [1, 2, 3, 5], last=weekdays(9)[0])
    nulled_rows = [raw_row(FRIDAY, "A", 7.0), *make_price_series("A", [None] * 8)]
    assert values(
        build_return_profiles(make_raw_df(spark, priced_rows + nulled_rows), returns=3),
        "ticker",
    ) == ["A"]
    assert build_return_profiles(
        make_raw_df(spark, priced_rows + nulled_rows), returns=4
    ).isEmpty()


@pytest.mark.parametrize("block_size", [2048, 50, 4])
def test_correlated_pairs_have_no_false_positives_and_high_recall(
    profiles, true_pairs, block_size
):
    rows = find_correlated_pairs(profiles, block_size=block_size).collect()
    actual_pairs = {(row.ticker_a, row.ticker_b): row.correlation for row in rows}
    assert len(actual_pairs) == len(rows)
    assert actual_pairs == pytest.approx(
        {pair: true_pairs[pair] for pair in actual_pairs}
    )
    assert len(actual_pairs) >= 0.95 * len(true_pairs)


@pytest.mark.parametrize(
    ("block_size", "risk"), [(2048, 0), (50, 0), (10, 0), (2, 1e-9)]
)
def test_comovement_groups_match_connected_components(
    profiles, returns, true_pairs, block_size, risk
):
    root_by_ticker = get_min_node_by_component(returns, true_pairs)
    group_sizes = Counter(root_by_ticker.values())
    assert group_sizes["LINK000"] == 12
    groups_df = comovement_groups(profiles, risk=risk, block_size=block_size)
    actual = values(groups_df, "ticker", "group_ticker", "group_size")
    assert actual == [
        (ticker, group, group_sizes[group]) for ticker, group in root_by_ticker.items()
    ]


def test_search_compares_across_groups_but_not_within_them(profiles):
    def count_matches(tickers, left, right, scores):
        return pa.table({"matches": [len(scores)]})

    duplicates_df = profiles.where("ticker LIKE 'COPY%'").selectExpr(
        "*", "greatest(ticker, 'COPY012') AS known"
    )
    search = Search(tickers=15, threshold=0.9, block_size=4, bits=3)
    match_counts_df = search.run(
        duplicates_df, count_matches, schema_of(matches=BIGINT), group="known"
    )
    assert sum(values(match_counts_df, "matches")) == 13 * 2 + 1


def test_search_method_is_independent_of_ticker_count():
    for ticker_count in (0, 10, 10**8):
        assert Search.exact(ticker_count, 0.9, 2048, tasks=8).bits == 0
        assert Search.hashed(ticker_count, 0.9, 0.01, 2048).bits > 0
    assert 0 < Search.hashed(10**8, 0.9, 1e-17, 2048).bands < 1000


def test_pair_and_group_reports_agree_with_full_matrix_on_sample_data(
    spark, sample_dir
):
    tickers, vectors = zip(
        *values(
            build_return_profiles(read_table(spark, sample_dir, "raw_bars")),
            "ticker",
            "profile",
        )
    )
    expected_pairs = {
        (tickers[a], tickers[b])
        for a, b in zip(*np.nonzero(np.triu(np.corrcoef(vectors) >= 0.9, 1)))
    }
    actual_pairs = set(
        values(
            reports.approx_correlated_pairs(spark, sample_dir), "ticker_a", "ticker_b"
        )
    )
    assert (
        actual_pairs <= expected_pairs
        and len(actual_pairs) >= 0.9 * len(expected_pairs) > 0
    )
    groups = values(
        reports.comovement_groups(spark, sample_dir), "ticker", "group_ticker"
    )
    assert dict(groups) == get_min_node_by_component(tickers, expected_pairs)


def test_factor_loadings_match_full_matrix_eigendecomposition(profiles, returns):
    eigenvalues, eigenvectors = np.linalg.eigh(np.corrcoef(list(returns.values())))
    expected = (
        eigenvectors[:, -1]
        * np.sign(eigenvectors[:, -1].sum())
        * np.sqrt(eigenvalues[-1])
    )
    _, loadings, explained_shares = zip(
        *values(
            compute_factor_loadings(profiles), "ticker", "loading", "explained_share"
        )
    )
    assert loadings == pytest.approx(expected)
    assert explained_shares == pytest.approx(
        [eigenvalues[-1] / len(returns)] * len(returns)
    )


def test_connected_components_on_graph_too_large_for_one_task(spark, tiny_slices):
    rng = Random(4)
    nodes = rng.sample([f"{number:03}" for number in range(200)], 200)
    chain_edges = list(zip(nodes[:40], nodes[1:41]))
    star_edges = [(nodes[41], leaf) for leaf in nodes[42:120]]
    edges = (
        chain_edges
        + star_edges
        + [tuple(rng.choices(nodes[120:], k=2)) for _ in range(40)]
    )
    expected = [
        (node, root)
        for node, root in sorted(get_min_node_by_component(nodes, edges).items())
        if node != root
    ]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    try:
        roots_df = find_component_roots(
            spark.createDataFrame(edges, "a string, b string")
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert values(roots_df, "node", "root") == expected
