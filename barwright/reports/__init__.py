"""Report queries over a data directory. Each takes ``(spark, data_dir)`` and publishes nothing."""

from barwright.reports.crawls import (
    contiguous_pages,
    crawl_stop_report,
    listed_ticker_coverage,
    page_items,
    scrape_ticker_list,
)
from barwright.reports.files import (
    date_from_file_name,
    listing_counts,
    recent_sessions,
    session_present,
)
from barwright.reports.indicators import (
    breakout_signals,
    close_lags,
    ema_vwap_crossovers,
    hilo_snapshot,
    indicator_spans,
    latest_screener,
    recursive_ema,
    refined_rows,
    technical_indicators,
    volume_spikes,
    warmup_drift,
)
from barwright.reports.market import (
    aligned_closes,
    approx_turnover_quantiles,
    liquidity_ranking,
    market_breadth,
    period_bars,
    split_adjusted_bars,
    top_movers,
)
from barwright.reports.operations import (
    fetch_plan,
    freshness_gate,
    landing_delay_report,
    latest_landed_date,
    misplaced_day_files,
    missing_sessions,
    overlapping_refreshes,
    recent_files,
    refresh_lag_report,
    ticker_fetch_plan,
)
from barwright.reports.performance import ticker_performance, trend_backtest
from barwright.reports.quality import (
    price_jump_suspects,
    repeated_bar_report,
    rows_per_date,
    stale_price_runs,
    ticker_gap_ranges,
)
from barwright.reports.risk import (
    approx_correlated_pairs,
    benchmark_beta,
    comovement_groups,
    market_factor_loadings,
    max_drawdown,
    rolling_volatility,
    traded_correlation_matrix,
)
from barwright.reports.vendor import (
    adjusted_history,
    audit_status,
    audit_summary,
    corporate_actions,
    missing_tickers,
    point_in_time_closes,
    raw_vendor_reconciliation,
    symbol_spellings,
    vendor_revisions,
)

__all__ = [
    "adjusted_history",
    "aligned_closes",
    "approx_correlated_pairs",
    "approx_turnover_quantiles",
    "audit_status",
    "audit_summary",
    "benchmark_beta",
    "breakout_signals",
    "close_lags",
    "comovement_groups",
    "contiguous_pages",
    "corporate_actions",
    "crawl_stop_report",
    "date_from_file_name",
    "ema_vwap_crossovers",
    "fetch_plan",
    "freshness_gate",
    "hilo_snapshot",
    "indicator_spans",
    "landing_delay_report",
    "latest_landed_date",
    "latest_screener",
    "liquidity_ranking",
    "listed_ticker_coverage",
    "listing_counts",
    "market_breadth",
    "market_factor_loadings",
    "max_drawdown",
    "misplaced_day_files",
    "missing_sessions",
    "missing_tickers",
    "overlapping_refreshes",
    "page_items",
    "period_bars",
    "point_in_time_closes",
    "price_jump_suspects",
    "raw_vendor_reconciliation",
    "recent_files",
    "recent_sessions",
    "recursive_ema",
    "refined_rows",
    "refresh_lag_report",
    "repeated_bar_report",
    "rolling_volatility",
    "rows_per_date",
    "scrape_ticker_list",
    "session_present",
    "split_adjusted_bars",
    "stale_price_runs",
    "symbol_spellings",
    "technical_indicators",
    "ticker_fetch_plan",
    "ticker_gap_ranges",
    "ticker_performance",
    "top_movers",
    "traded_correlation_matrix",
    "trend_backtest",
    "vendor_revisions",
    "volume_spikes",
    "warmup_drift",
]
