"""Read and fingerprint the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from barwright.filesystem import escape_glob
from barwright.sources.schemas import require_columns
from barwright.sources.tables import table_path

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "quality"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a table, raising an error if a required column is missing."""
    path = table_path(data_dir, name)
    df = spark.read.parquet(escape_glob(path))
    require_columns(df.columns, REQUIRED_COLUMNS[name], path)
    return df


def table_fingerprint(spark: SparkSession, data_dir: str, name: str) -> int:
    """Hash a table's file paths, sizes and modification times to detect changes without opening the files."""
    files = spark.read.load(
        escape_glob(table_path(data_dir, name)), "binaryFile", recursiveFileLookup=True
    )
    return (
        files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
        or 0
    )
