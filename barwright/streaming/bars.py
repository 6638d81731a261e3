"""Streaming jobs that process raw bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lead, lit

from barwright.filesystem import join
from barwright.functions.dates import file_date
from barwright.functions.indicators import LOOKBACK
from barwright.functions.symbols import is_non_empty
from barwright.operators.bars import (
    bar_dates,
    ticker_date_window,
    daily_bars,
    deduplicate_by_key,
    get_latest_bars,
    filter_valid_rows,
    with_month,
)
from barwright.operators.files import select_files, with_session_date
from barwright.operators.refined import INDICATORS, to_published_format, with_indicators
from barwright.operators.validation import PLACEMENT_RULES, with_rejection_reasons
from barwright.session import coalesce_scan
from barwright.sinks.partitioned import PartitionedTable
from barwright.sinks.refined import publish_refined, read_refined, refined_table
from barwright.sinks.versioned import VersionedTable
from barwright.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    LANDED_COLUMNS,
    RAW_COLUMNS,
    STRING,
    schema_of,
)
from barwright.sources.tables import stream_table
from barwright.streaming.runner import process_available, ticker_shard
from barwright.workspace import new_output_path

_RECEIVED_SCHEMA = schema_of(batch=BIGINT, **RAW_COLUMNS)
_REJECTED_SCHEMA = schema_of(batch=BIGINT, **RAW_COLUMNS, date=DATE, reasons=STRING)
_DISTINCT_SCHEMA = schema_of(month=DATE, date=DATE, **LANDED_COLUMNS)
_RECENT_SCHEMA = schema_of(
    shard=INT,
    date=DATE,
    row_id=BIGINT,
    is_newest=BOOLEAN,
    **LANDED_COLUMNS,
    **INDICATORS
)


def stream_refined_refresh(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Republish the refined table whenever new raw rows arrive, and return it.

    A new date advances the 60-session window and changes every ticker's earliest window frames, so each
    micro-batch does a full refresh. Only the rows for those 60 dates are kept as state, since the
    window never moves backward. Invalid rows are written to ``<folder>/quarantine``, partitioned by batch.
    """
    folder = folder or new_output_path(spark, "refined-stream")
    state_table = VersionedTable(spark, join(folder, "received"), _RECEIVED_SCHEMA)
    output_path = join(folder, "table")
    quarantine_table = PartitionedTable(
        spark, join(folder, "quarantine"), _REJECTED_SCHEMA, "batch"
    )

    def republish(batch_df: DataFrame, batch_id: int) -> None:
        if batch_df.isEmpty():
            return
        batch_df = batch_df.withColumn("batch", lit(batch_id).cast("bigint"))
        combined_df = batch_df.unionByName(
            state_table.read().where(col("batch") < batch_id)
        )
        selection = select_files(combined_df)
        quarantine_table.replace(
            with_rejection_reasons(batch_df, PLACEMENT_RULES).where(
                col("reasons") != ""
            )
        )
        state_table.publish(
            combined_df.where(
                selection.is_selected() & file_date(col("file_name")).isNotNull()
            )
        )
        publish_refined(state_table.read(), selection, output_path)
        state_table.remove_unused()
        refined_table(spark, output_path).remove_unused()

    process_available(
        stream_table(spark, data_dir, "raw_bars", files_per_batch), folder, republish
    )
    return coalesce_scan(read_refined(spark, output_path))


def stream_landing_monitor(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count total, late and invalid rows per arrival date. The state store holds one row per day."""
    folder = folder or new_output_path(spark, "landing-monitor")
    counts = (
        with_session_date(stream_table(spark, data_dir, "raw_bars", files_per_batch))
        .withColumn("landed_on", col("landed_at").cast("date"))
        .groupBy("landed_on")
        .agg(
            count("*").alias("records"),
            count_if(col("date").isNull()).alias("undated"),
            count_if(~is_non_empty(col("ticker"))).alias("tickerless"),
            count_if(datediff("landed_on", "date") > 1).alias("late"),
            F.min("date").alias("oldest_date"),
            F.max("date").alias("newest_date"),
        )
    )
    table = VersionedTable(spark, join(folder, "table"), counts.schema)

    def publish_counts(daily_counts: DataFrame, _: int) -> None:
        table.publish(daily_counts)
        table.remove_unused(keep=1)

    process_available(counts, folder, publish_counts, "complete")
    return table.read()


def stream_latest_indicators(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update and return each ticker's latest close and indicators.

    The table retains each ticker's latest 20 bars, since an older bar can never re-enter that
    window. Each micro-batch is pre-aggregated to bars before the shuffle. A per-key stateful function
    could not do this: it would send all snapshots of a hot ticker through a single task.
    """
    folder = folder or new_output_path(spark, "latest-indicators")
    table = PartitionedTable(
        spark,
        join(folder, "table"),
        _RECENT_SCHEMA,
        "shard",
        sort_by=("is_newest", "ticker"),
    )

    def merge_bars(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        bars = deduplicate_by_key(
            updates_df.unionByName(existing_df.select(*updates_df.columns))
        )
        latest_bars = with_indicators(get_latest_bars(bars, LOOKBACK + 1))
        return latest_bars.withColumns(
            {
                "is_newest": lead("date").over(ticker_date_window()).isNull(),
                "shard": ticker_shard(),
            }
        )

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        table.merge(
            get_latest_bars(daily_bars(batch_df), LOOKBACK + 1).withColumn(
                "shard", ticker_shard()
            ),
            merge_bars,
        )

    process_available(
        stream_table(spark, data_dir, "raw_bars", files_per_batch), folder, merge_batch
    )
    return to_published_format(table.read().where("is_newest")).select(
        "ticker", "date", "cl", *INDICATORS
    )


def stream_bar_dedup(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate landed bars into an append-only Parquet table, and return its rows.

    Duplicates can arrive at any time, so a state store would have to retain every bar indefinitely. The
    output already does, so each micro-batch is deduplicated against the existing rows for its dates.
    """
    folder = folder or new_output_path(spark, "distinct-bars")
    table = PartitionedTable(
        spark,
        join(folder, "table"),
        _DISTINCT_SCHEMA,
        "month",
        sort_by=("date", "ticker"),
    )

    def append_new_bars(batch_df: DataFrame, _: int) -> None:
        dates = [row.date for row in bar_dates(batch_df).collect()]
        if dates:
            date_filter = col("date").isin([day.isoformat() for day in dates])
            existing_df = table.read({day.replace(day=1) for day in dates}).where(
                date_filter
            )
            table.append(
                with_month(filter_valid_rows(batch_df))
                .select(*existing_df.columns)
                .distinct()
                .subtract(existing_df)
            )

    raw_df = stream_table(spark, data_dir, "raw_bars", files_per_batch).select(
        "file_name", *LANDED_COLUMNS
    )
    process_available(raw_df, folder, append_new_bars)
    return table.read().drop("month")
