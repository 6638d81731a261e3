"""Partition documents into size-bounded shards and remove byte spans from their text."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from barwright.llm.frames import pack_other_columns, quoted
from barwright.llm.texts import run_starts
from barwright.session import get_shuffle_partitions

SHARD_BYTES = 8 << 20

# Shards are hash-partitioned across tasks, so several per task are needed to avoid idle tasks.
_SHARDS_PER_TASK = 4

# Sentinel id that makes rows with a null doc_id sort last.
MAX_DOC_ID = (1 << 63) - 1

REMOVAL_SCHEMA = (
    "n_bytes long, n_removed long, removed_spans array<struct<start: long, end: long>>"
)
REMOVAL_COLUMN_NAMES = ("n_bytes", "n_removed", "removed_spans")


class ShardedDocuments:
    """Documents with a ``shard`` column, where each shard holds up to about `SHARD_BYTES` of text.

    In ``rows``, documents are keyed by ``id`` and ``variant``, a text hash that distinguishes rows
    with a duplicate or null doc_id. All steps that group ``rows`` by shard reuse the same shuffle.
    """

    def __init__(self, docs: DataFrame):
        self.text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
        self._names = docs.drop(*REMOVAL_COLUMN_NAMES).columns
        num_shards = max(
            math.ceil(self.text_bytes / SHARD_BYTES),
            _SHARDS_PER_TASK * get_shuffle_partitions(docs.sparkSession),
        )
        self._shard = pmod(xxhash64("id", "variant"), lit(num_shards))
        self.rows = docs.select(
            coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID)).alias("id"),
            F.hash("text").alias("variant"),
            "text",
            pack_other_columns(docs, "text", *REMOVAL_COLUMN_NAMES),
        ).withColumn("shard", self._shard)

    def without(self, spans: DataFrame) -> DataFrame:
        """Return all documents with the bytes covered by ``spans`` (id, variant, start, end) removed.

        Adds the `REMOVAL_SCHEMA` columns: the original text size, the number of bytes removed, and the
        merged spans. Null text stays null. Binary text is cut at the exact offsets; for strings, any
        partial UTF-8 character left at a span boundary is also dropped.
        """
        text_field = self.rows.schema["text"]
        result_schema = StructType([text_field, *StructType.fromDDL(REMOVAL_SCHEMA)])
        arrow_schema = to_arrow_schema(result_schema)
        is_binary = isinstance(text_field.dataType, BinaryType)

        def remove_shard_spans(docs: pa.Table, shard_spans: pa.Table) -> pa.Table:
            spans_by_doc = _spans_by_document(shard_spans)
            byte_ranges = [
                spans_by_doc.get(key, [])
                for key in zip(docs["id"].to_pylist(), docs["variant"].to_pylist())
            ]
            columns = pa.table(
                remove_byte_ranges(docs["text"], byte_ranges, is_binary),
                schema=arrow_schema,
            )
            return columns.add_column(0, "row", docs["row"])

        spans = spans.select(
            self._shard.alias("shard"), "id", "variant", "start", "end"
        )
        cogrouped = self.rows.groupBy("shard").cogroup(spans.groupBy("shard"))
        cleaned_docs = cogrouped.applyInArrow(
            remove_shard_spans, StructType([self.rows.schema["row"], *result_schema])
        )
        return cleaned_docs.select("row.*", *result_schema.names).select(
            *map(quoted, self._names), *REMOVAL_COLUMN_NAMES
        )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be non-empty and sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    gaps = np.flatnonzero(starts[1:] > max_ends[:-1])
    return list(
        zip(
            starts[np.append(0, gaps + 1)].tolist(),
            max_ends[np.append(gaps, -1)].tolist(),
        )
    )


def remove_byte_ranges(
    texts: pa.Array | pa.ChunkedArray,
    byte_ranges: list[list[tuple[int, int]]],
    is_binary: bool = False,
) -> list[list]:
    """Return the texts with their ``byte_ranges`` removed, followed by the `REMOVAL_SCHEMA` columns."""
    original_texts = texts.cast(pa.large_binary()).to_pylist()
    cleaned_texts = []
    for text, spans in zip(original_texts, byte_ranges):
        if text is None:
            cleaned_texts.append(None)
            continue
        boundaries = [0, *(offset for span in spans for offset in span), len(text)]
        segments = [
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        cleaned_texts.append(
            b"".join(segments)
            if is_binary
            else "".join(segment.decode(errors="ignore") for segment in segments)
        )
    sizes = [len(text or b"") for text in original_texts]
    return [
        cleaned_texts,
        sizes,
        [sum(end - start for start, end in spans) for spans in byte_ranges],
        byte_ranges,
    ]


def _spans_by_document(spans: pa.Table) -> dict[tuple[int, int], list[tuple[int, int]]]:
    column_names = ("id", "variant", "start", "end")
    spans = spans.sort_by([(name, "ascending") for name in column_names])
    ids, variants, starts, ends = (spans[name].to_numpy() for name in column_names)
    boundaries = [*run_starts(ids, variants), len(ids)]
    return {
        (int(ids[low]), int(variants[low])): merge_spans(
            starts[low:high], ends[low:high]
        )
        for low, high in zip(boundaries, boundaries[1:])
    }
