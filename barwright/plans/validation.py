"""Validate landed rows and quarantine the invalid ones."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, split, when
from pyspark.sql.types import StructType

from barwright.filesystem import join
from barwright.operators.validation import with_rejection_reasons
from barwright.sinks.versioned import VersionedTable
from barwright.sources.raw import RawInput, read_raw
from barwright.sources.schemas import DATE, STRING, TABLE_SCHEMAS, schema_of
from barwright.sources.tables import raw_path
from barwright.workspace import new_output_path

log = logging.getLogger(__name__)

QUARANTINE_SCHEMA = StructType(
    [*TABLE_SCHEMAS["raw_bars"], *schema_of(date=DATE, reasons=STRING)]
)
VALIDATED_SCHEMA = StructType([*QUARANTINE_SCHEMA, *schema_of(verdict=STRING)])


def quarantine_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the quarantine table for ``folder``: the full rows rejected by the last run, with rejection reasons."""
    return VersionedTable(spark, join(folder, "quarantine"), QUARANTINE_SCHEMA)


def quarantine_invalid_rows(raw: DataFrame, rules: Sequence[str], folder: str) -> None:
    """Write the rows that violate any of ``rules`` to the quarantine table."""
    rejected_df = with_rejection_reasons(raw, rules).where(col("reasons") != "")
    table = quarantine_table(raw.sparkSession, folder)
    log.info("Quarantined rows are in %s", table.publish(rejected_df.hint("rebalance")))
    table.remove_unused(keep=1)


def validated_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table of all validated rows, partitioned into ``verdict=accepted`` and ``verdict=quarantined``."""
    return VersionedTable(spark, folder, VALIDATED_SCHEMA, partition_by=("verdict",))


def read_quarantined_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows rejected by `validate_rows`."""
    return validated_table(spark, folder).read().where(col("verdict") == "quarantined")


def validate_rows(spark: SparkSession, raw: RawInput, folder: str) -> dict[str, int]:
    """Validate every raw row against all rules and return the number of violations per rule.

    Accepted and quarantined rows are published in a single write, so each row ends up in exactly one partition.
    """
    verdict = when(col("reasons") == "", "accepted").otherwise("quarantined")
    validated_table(spark, folder).publish(
        with_rejection_reasons(read_raw(spark, raw)).withColumn("verdict", verdict)
    )
    reasons = read_quarantined_rows(spark, folder).select(
        explode(split("reasons", ",")).alias("reason")
    )
    reason_counts = dict(sorted(reasons.groupBy("reason").count().collect()))
    log.info("Quarantined rows by reason: %s", reason_counts)
    return reason_counts


def bar_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the landed rows and return the quarantined ones with all their rejection reasons."""
    folder = new_output_path(spark, "validated")
    validate_rows(spark, raw_path(spark, data_dir), folder)
    return read_quarantined_rows(spark, folder).select(
        "row_id", "file_name", "ticker", "reasons"
    )
