"""Convert raw documents to training tokens: filter, deduplicate documents and passages, decontaminate and encode.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data folder containing ``labels`` and ``benchmark``.
Every stage except the last preserves its input columns. All stages accept empty input.
"""

import argparse
import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from barwright.filesystem import Folder, escape_glob, join
from barwright.llm import pieces
from barwright.llm.decontamination import drop_contaminated
from barwright.llm.frames import pack_other_columns, quoted
from barwright.llm.near_duplicates import drop_near_duplicates
from barwright.llm.quality import fit_resampler
from barwright.llm.repeats import remove_repeats
from barwright.llm.tables import read_corpus_table, table_fingerprint
from barwright.session import build_session, build_local_settings
from barwright.workspace import new_output_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling toward those labelled high quality. Drop null and blank texts."""
    return fit_resampler(docs, read_corpus_table(spark, sf_dir, "labels")).select(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows and keep the first document of each near-duplicate group. Null and blank texts are kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, and drop documents that become blank as a result.

    Updates ``n_chars`` if the column exists. Texts that were already null or blank pass through unchanged.
    """
    deduped_df = remove_repeats(
        docs.select(
            "doc_id", "text", pack_other_columns(docs, "text").alias("document")
        )
    )
    is_unchanged = col("n_removed") == 0
    columns = {name: quoted("document")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(is_unchanged, columns["n_chars"]).otherwise(length)
    filtered_df = deduped_df.where(is_unchanged | col("text").rlike(r"\S"))
    return filtered_df.select(*(column.alias(name) for name, column in columns.items()))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap with a benchmark item. Null and blank texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token IDs, using BPE dropout. Null text yields null IDs."""
    return pieces.encode(docs, pieces.load_model(spark))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode_documents),
]

# Side input table that a stage reads in addition to the documents.
_SIDE_TABLES = {keep_good_documents: "labels", drop_benchmark_leaks: "benchmark"}


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run `write_stages` and read the final output. ``out`` defaults to a new path in the shared folder."""
    return spark.read.parquet(
        escape_glob(
            write_stages(spark, sf_dir, out or new_output_path(spark, "corpus"))
        )
    )


def write_stages(spark: SparkSession, sf_dir: str, out: str) -> str:
    """Run `STAGES` on the documents in ``sf_dir``, write each result under ``out``, and return the final output path.

    Each stage writes to a unique directory, then commits it with a marker file keyed by a fingerprint of all
    upstream input files. A rerun with the same ``out`` resumes after the last completed stage with unchanged
    inputs: a new benchmark reruns the last two stages, and new documents rerun all of them.
    """
    output_dir = Folder(spark, out)
    docs = read_corpus_table(spark, sf_dir, "documents")
    fingerprints = [table_fingerprint(spark, sf_dir, "documents")]
    for name, stage in STAGES:
        if stage in _SIDE_TABLES:
            fingerprints.append(table_fingerprint(spark, sf_dir, _SIDE_TABLES[stage]))
        marker_file = f"{name}-{hashlib.blake2b(str(fingerprints).encode(), digest_size=8).hexdigest()}.done"
        if not output_dir.exists(marker_file):
            attempt_dir = Folder(spark, join(out, name)).new_entry()
            stage(spark, docs, sf_dir).write.parquet(attempt_dir.path)
            output_dir.publish_text(marker_file, attempt_dir.name)
        path = join(out, name, output_dir.read_text(marker_file))
        docs = spark.read.parquet(escape_glob(path))
    return path


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and print the path of the tokenized output."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "--data", required=True, help="the folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--out",
        required=True,
        help="the pipeline's folder; give the same one to go on after a stop",
    )
    parser.add_argument(
        "--cores", type=int, help="run on this machine, with so many cores"
    )
    args = parser.parse_args(argv)
    spark = build_session(build_local_settings(args.cores) if args.cores else {})
    print(write_stages(spark, args.data, args.out))


if __name__ == "__main__":
    main()
