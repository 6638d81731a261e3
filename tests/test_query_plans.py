"""Tests for the physical plan properties that keep reports efficient on large inputs."""

import re

import pytest

from barwright import plans, reports

# The JVM never JIT-compiles larger methods, so they stay interpreted and run many times slower.
JIT_LIMIT_BYTES = 8000


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(query, mode="simple"):
        query(spark, odd_dir).explain(mode)
        return capsys.readouterr().out

    return explain


def collect_executed_plans(spark, data_dir, query) -> list[str]:
    """Run a query and return the physical plan of each SQL execution it triggered."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    spark.range(1).collect()
    first_id = get_latest_execution_id() + 1
    query(spark, data_dir).collect()
    return [
        status_store.execution(n).get().physicalPlanDescription()
        for n in range(first_id, get_latest_execution_id() + 1)
    ]


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (plans.wide_to_long, 0),
        (reports.refined_rows, 1),
        (reports.close_lags, 1),
        (reports.indicator_spans, 1),
        (reports.recursive_ema, 1),
        (reports.breakout_signals, 1),
        (reports.ema_vwap_crossovers, 1),
        (reports.period_bars, 1),
        (reports.max_drawdown, 1),
        (reports.stale_price_runs, 1),
        (reports.technical_indicators, 1),
        (reports.ticker_performance, 1),
        (reports.trend_backtest, 3),
    ],
)
def test_shuffle_count(plan_of, query, shuffles):
    plan = plan_of(query)
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("query", [reports.technical_indicators, reports.recursive_ema])
def test_smoothing_adds_one_extra_sort(plan_of, query):
    assert len(re.findall(r"\bSort ", plan_of(query))) == 2


@pytest.mark.parametrize(
    ("query", "column", "scans"),
    [
        (plans.download_long_bars, "quotes", 1),
        (reports.aligned_closes, "close", 1),
        (plans.refined_backfill, "close", 3),
        (plans.refined_incremental_merge, "landed_at", 3),
        (plans.daily_cycle, "volume", 1),
    ],
)
def test_scan_count_across_all_executions(spark, odd_dir, query, column, scans):
    executed_plans = collect_executed_plans(spark, odd_dir, query)
    schemas = re.findall(
        rf"Location: .*{re.escape(odd_dir)}.*\n(?:.+\n)*?ReadSchema: (.*)",
        "\n".join(executed_plans),
    )
    assert sum(f"{column}:" in schema for schema in schemas) == scans


def test_backfill_slices_skewed_tickers_without_extra_scan(spark, odd_dir, tiny_slices):
    executed_plans = collect_executed_plans(spark, odd_dir, plans.refined_backfill)
    assert any("_slice" in plan for plan in executed_plans)
    # One scan each for the input statistics, the quarantine and the refined rows.
    assert sum(odd_dir in plan for plan in executed_plans) == 3


def test_long_bars_shuffle_quote_prices_once(spark, odd_dir):
    # Simulate requests too large to broadcast. Disable AQE because its plan lists each shuffle twice.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        executed_plans = collect_executed_plans(
            spark, odd_dir, plans.download_long_bars
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", True)
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", "\n".join(executed_plans))
    assert (
        sum(
            "ticker#" in columns and ("high#" in columns or "frame_id#" in columns)
            for columns in shuffle_inputs
        )
        == 1
    )


def test_file_filter_is_pushed_down_to_scan(plan_of):
    assert re.search(
        r"PushedFilters:.*GreaterThanOrEqual\(file_name,b3_",
        plan_of(reports.refined_rows, "formatted"),
    )


@pytest.mark.parametrize(
    ("query", "unread"),
    [(reports.rolling_volatility, "high"), (reports.missing_tickers, "close")],
)
def test_unused_columns_are_pruned(plan_of, query, unread):
    schemas = re.findall("ReadSchema: .*", plan_of(query, "formatted"))
    assert schemas and not any(f"{unread}:" in schema for schema in schemas)


@pytest.mark.parametrize("query", [reports.top_movers, reports.recent_files])
def test_rank_limit_is_applied_before_shuffle(plan_of, query):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [
        reports.refined_rows,
        reports.indicator_spans,
        reports.warmup_drift,
        reports.ema_vwap_crossovers,
    ],
)
def test_codegen_methods_stay_below_jit_limit(spark, plan_of, tiny_slices, query):
    # Disable AQE because an adaptive plan shows no generated code until it has run.
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(query, "codegen"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", True)
    assert max(map(int, method_sizes)) < JIT_LIMIT_BYTES
