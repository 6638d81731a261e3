"""Streaming jobs for vendor requests and responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    col,
    floor,
    lit,
    pmod,
    transform,
    trunc,
)
from pyspark.sql.types import ArrayType

from barwright.filesystem import join
from barwright.functions.numbers import nan_to_null
from barwright.functions.symbols import symbol_ticker
from barwright.operators.audit import audit_timeliness
from barwright.operators.quotes import (
    get_valid_quotes,
    deduplicate_keep_last,
    get_latest_quotes,
)
from barwright.operators.skew import salted_join
from barwright.sinks.partitioned import PartitionedTable
from barwright.sources.schemas import (
    BAR_VALUES,
    BIGINT,
    DATE,
    LANDED_COLUMNS,
    STRING,
    TIMESTAMP,
    schema_of,
)
from barwright.sources.tables import stream_table
from barwright.streaming.runner import process_available
from barwright.workspace import cached, checkpoint, new_output_path

_QUOTE_SCHEMA = schema_of(date=DATE, **LANDED_COLUMNS, frame_id=BIGINT)
# A message is either a request (null frame_id) or a response.
_MESSAGE_SCHEMA = schema_of(
    part=BIGINT,
    download_id=BIGINT,
    frame_id=BIGINT,
    at=TIMESTAMP,
    tickers=ArrayType(STRING),
)
_AUDIT_SCHEMA = schema_of(
    month=DATE,
    download_id=BIGINT,
    requested=BIGINT,
    frames=BIGINT,
    ok_tickers=BIGINT,
    status=STRING,
)

# The message log is partitioned by download ID range. Ranges wrap around to bound the partition count
# when IDs are sparse. Changing either value requires a new output folder.
IDS_PER_LOG_PARTITION = 4096
NUM_LOG_PARTITIONS = 1024


def stream_quote_landing(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest vendor quotes into a date-partitioned bars table and return the table.

    Each bar stores its ``frame_id``, so stale or duplicate frames that arrive later have no effect.
    """
    folder = folder or new_output_path(spark, "quote-landing")
    table = PartitionedTable(
        spark, join(folder, "table"), _QUOTE_SCHEMA, "date", sort_by=("ticker",)
    )

    def merge_quotes(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return deduplicate_keep_last(
            existing.unionByName(updates),
            ["date", "ticker"],
            ["frame_id"],
            list(BAR_VALUES),
        )

    quotes = get_valid_quotes(
        stream_table(spark, data_dir, "quote_frames", files_per_batch)
    )
    projected_df = quotes.select(*_QUOTE_SCHEMA.names, "place")
    process_available(
        projected_df,
        folder,
        lambda batch_df, _: table.merge(get_latest_quotes(batch_df), merge_quotes),
    )
    return table.read()


def stream_download_audit(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track whether each multi-ticker download got a response within an hour and return the audit table.

    A stream-stream join would require watermarks, which drop late messages and delay output for the
    latest requests. Instead, messages are logged and each micro-batch re-audits the downloads it
    references, reading only their log partitions. A download stays ``timed_out`` until one of its
    on-time frames is ingested.
    """
    folder = folder or new_output_path(spark, "download-audit")
    message_log = PartitionedTable(
        spark,
        join(folder, "messages"),
        _MESSAGE_SCHEMA,
        "part",
        sort_by=("download_id",),
    )
    table = PartitionedTable(
        spark, join(folder, "table"), _AUDIT_SCHEMA, "month", sort_by=("download_id",)
    )

    def audit_batch(batch_df: DataFrame, _: int) -> None:
        partition_id = pmod(
            floor(col("download_id") / IDS_PER_LOG_PARTITION), lit(NUM_LOG_PARTITIONS)
        )
        batch_df = checkpoint(
            batch_df.withColumn("part", partition_id).select(*_MESSAGE_SCHEMA.names)
        )
        partitions = message_log.partitions_of(batch_df)
        download_ids = batch_df.select("download_id").distinct()
        message_log.append(batch_df.subtract(message_log.read(partitions)))
        with cached(
            salted_join(
                message_log.read(partitions),
                download_ids,
                ["download_id"],
                ["frame_id"],
            )
        ) as messages:
            is_request = col("frame_id").isNull()
            event_time = col("at")
            audit_df = audit_timeliness(
                messages.where(is_request).select(
                    "download_id", event_time.alias("requested_at"), "tickers"
                ),
                messages.where(~is_request).select(
                    "download_id",
                    "frame_id",
                    event_time.alias("received_at"),
                    "tickers",
                ),
            )
            table.upsert(
                audit_df.withColumn("month", trunc("requested_at", "month")),
                ["download_id"],
            )

    downloads, frames = (
        stream_table(spark, data_dir, name, files_per_batch)
        for name in ("downloads", "quote_frames")
    )
    process_available(_build_messages(downloads, frames), folder, audit_batch)
    return table.read().drop("month")


def _build_messages(downloads: DataFrame, frames: DataFrame) -> DataFrame:
    """Union multi-ticker requests (with distinct tickers) and responses (with tickers that have a close price)."""
    requests = downloads.where(array_size("tickers") > 1).select(
        "download_id",
        col("requested_at").alias("at"),
        array_distinct(array_compact("tickers")).alias("tickers"),
    )
    quotes_with_close = F.filter(
        "quotes", lambda quote: nan_to_null(quote["close"]).isNotNull()
    )
    tickers = transform(quotes_with_close, lambda quote: symbol_ticker(quote["symbol"]))
    responses = frames.select(
        "download_id",
        "frame_id",
        col("received_at").alias("at"),
        tickers.alias("tickers"),
    )
    return responses.unionByName(requests, allowMissingColumns=True)
