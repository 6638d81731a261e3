"""Queries that apply the operators to the tables in a data directory. Each takes (spark, data_dir)."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, length, lit, sha2, size

from barwright.defaults import TODAY
from barwright.llm import pieces, warc
from barwright.llm.decontamination import mark_contamination
from barwright.llm.extraction import extract_main_text
from barwright.llm.licenses import scan_licenses
from barwright.llm.near_duplicates import near_duplicate_groups
from barwright.llm.neighbours import build_index
from barwright.llm.quality import fit_resampler
from barwright.llm.repeats import remove_repeats
from barwright.llm.sentence_spans import remove_repeated_sentences
from barwright.llm.tables import read_corpus_table
from barwright.workspace import new_output_path

__all__ = [
    "archived_pages",
    "benchmark_overlap",
    "dropout_tokens",
    "license_matches",
    "main_texts",
    "near_duplicates",
    "nearest_embeddings",
    "quality_sample",
    "repeated_bytes",
    "repeated_sentences",
]


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against the high-quality target set, and whether it is sampled."""
    docs = _read_document_texts(spark, data_dir)
    return fit_resampler(docs, read_corpus_table(spark, data_dir, "labels")).score(
        docs, drop=("text",)
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in earlier documents; return removal counts and the remaining text's hash."""
    docs = _read_document_texts(spark, data_dir).withColumn(
        "text", coalesce("text", lit("")).cast("binary")
    )
    span_count = size("removed_spans").cast("long").alias("n_spans")
    digest = sha2("text", 256).alias("kept_sha256")
    return remove_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", span_count, digest
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    extracted = extract_main_text(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read them back and index the captures."""
    archive_dir = new_output_path(spark, "archives")
    warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"),
        archive_dir,
        datetime.combine(TODAY, time()),
    )
    return warc.page_index(
        warc.assemble_captures(warc.read_archives(spark, archive_dir, payloads=False))
    )


def dropout_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids with BPE dropout, and whether they decode back to its text."""
    return pieces.encode(
        _read_document_texts(spark, data_dir), pieces.load_model(spark)
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license notices and passages found in each document."""
    return scan_licenses(_read_document_texts(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, and whether it is kept as the group's representative."""
    return near_duplicate_groups(_read_document_texts(spark, data_dir))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping words, and the count and hash of matched item ids."""
    return mark_contamination(
        _read_document_texts(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 100
) -> DataFrame:
    """Return the ten approximate nearest neighbours of each embedding whose id is a multiple of ``query_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return build_index(embeddings).search(
        embeddings.where(col("vec_id") % query_every == 0)
    )


def repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen sentence spans from each document and report the number of bytes removed."""
    span_count = size("removed_spans").cast("long").alias("n_spans")
    return remove_repeated_sentences(_read_document_texts(spark, data_dir)).select(
        "doc_id", "text", "n_bytes", "n_removed", span_count
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
