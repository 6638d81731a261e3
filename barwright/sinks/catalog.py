"""Register Parquet folders in the Spark SQL catalog."""

import json
import logging
import re
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException, UnsupportedOperationException
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from barwright.filesystem import Folder
from barwright.session import limit_listing_tasks
from barwright.sinks.lease import renew_leases

log = logging.getLogger(__name__)

_STORED_TABLE_SUFFIX = "__stored"
_GATHER_STATS_SETTING = "spark.sql.hive.gatherFastStats"


def register_table(
    spark: SparkSession,
    table: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> None:
    """Register ``database.table`` as an external table at ``path``, creating the database if needed.

    An unpartitioned table switches location atomically, so readers see either the old or the new data.
    The catalog stores a location per partition, so a partitioned table is built under a staging name.
    Readers never see a partial set of partitions, but the table is unavailable during the rename.
    """
    renew_leases()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_get_database_name(table)}")
    location = "'" + re.sub(r"(['\\])", r"\\\1", Folder(spark, path).uri()) + "'"
    metadata = _describe_owned_table(spark, table)
    is_external = metadata.get("type") == "EXTERNAL"
    if (
        is_external
        and not (partition_by or metadata.get("partition_columns"))
        and spark.table(table).schema == schema
    ):
        spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
        return

    def create_table(name: str) -> None:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {partition_clause} LOCATION {location}"
        )
        if partition_by:
            _add_partitions(spark, name)

    staging_table = f"{table}__incoming"
    if _describe_owned_table(spark, staging_table):
        spark.sql(f"DROP TABLE {staging_table}")
    create_table(staging_table)
    if is_external:
        spark.sql(f"DROP TABLE {table}")
    elif metadata:
        spark.sql(f"DROP VIEW {table}")
        spark.sql(f"DROP TABLE IF EXISTS {table}{_STORED_TABLE_SUFFIX}")
    try:
        spark.sql(f"ALTER TABLE {staging_table} RENAME TO {table}")
    except (AnalysisException, UnsupportedOperationException):
        log.warning(
            "The catalog cannot rename tables, so %s is filled in place",
            table,
            exc_info=True,
        )
        create_table(table)
        spark.sql(f"DROP TABLE {staging_table}")


def register_value_mapping_view(
    spark: SparkSession,
    table: str,
    path: str,
    schema: StructType,
    partition_col: str,
    value_map: Mapping[str, str],
) -> None:
    """Like `register_table`, but map placeholder partition values to their originals using ``value_map``.

    ``table`` becomes a view that applies the mapping. It depends only on the partition column, so a filter
    on any value still prunes to one partition.
    """
    register_table(spark, table + _STORED_TABLE_SUFFIX, path, schema, [partition_col])
    entries = ", ".join(
        f"CAST(X'{text.encode().hex()}' AS STRING)"
        for pair in value_map.items()
        for text in pair
    )
    mapped_col = f"coalesce(try_element_at(map({entries}), {partition_col}), {partition_col}) AS {partition_col}"
    columns = ", ".join(
        [*(name for name in schema.names if name != partition_col), mapped_col]
    )
    if _describe_owned_table(spark, table).get("type") == "EXTERNAL":
        spark.sql(f"DROP TABLE {table}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {table} AS SELECT {columns} FROM {table}{_STORED_TABLE_SUFFIX}"
    )


def is_registered(spark: SparkSession, table: str, path: str) -> bool:
    """Return whether ``database.table`` exists and points to ``path``."""
    metadata = _describe_owned_table(spark, table)
    if metadata.get("type") == "VIEW":
        return is_registered(spark, table + _STORED_TABLE_SUFFIX, path)
    return metadata.get("location") == Folder(spark, path).uri()


def _add_partitions(spark: SparkSession, table: str) -> None:
    """Register all partitions. Skip file statistics for the in-memory catalog, as only a Hive metastore uses them."""
    limit_listing_tasks(spark)
    original_setting = spark.conf.get(_GATHER_STATS_SETTING)
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        spark.conf.set(_GATHER_STATS_SETTING, False)
    try:
        spark.catalog.recoverPartitions(table)
    finally:
        spark.conf.set(_GATHER_STATS_SETTING, original_setting)


def _describe_owned_table(spark: SparkSession, table: str) -> dict:
    """Return the table's catalog metadata, or an empty dict if it does not exist.

    Raise `ValueError` for a managed table or a view not created by this module, since replacing it would destroy it.
    """
    if not (
        spark.catalog.databaseExists(_get_database_name(table))
        and spark.catalog.tableExists(table)
    ):
        return {}
    metadata = json.loads(spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").first()[0])
    if metadata["type"] != "EXTERNAL" and not metadata.get("view_text", "").endswith(
        f" FROM {table}{_STORED_TABLE_SUFFIX}"
    ):
        raise ValueError(
            f"{table} is not an external table ({metadata['type']}); choose another name"
        )
    return metadata


def _get_database_name(table: str) -> str:
    if not re.fullmatch(r"\w+\.\w+", table, re.ASCII):
        raise ValueError(f"Expected a name of the form database.table, not {table!r}")
    return table.partition(".")[0]
