"""Cluster near-duplicate documents using min-max hashing.

A signature stores both the minimum and maximum shingle hash under each permutation (Ji et al., "Min-Max Hash
for Jaccard Similarity", 2013). Each value matches between two documents with probability equal to their Jaccard
similarity, so half as many permutations give a signature of the usual length, with slightly lower variance.

Documents that match on a band share an LSH bucket. Buckets are never expanded into all pairs: each member is
compared with a pivot, the bucket's most central member, which resolves a duplicate cluster of any size in linear
time. Buckets that still span multiple components go through an exact prefix filter, so none of their edges are lost.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    floor,
    isnull,
    row_number,
    struct,
    xxhash64,
)

from barwright.llm.frames import add_columns
from barwright.llm.texts import (
    NON_SPACE_RUNS,
    RollingHasher,
    Texts,
    list_array,
    mix64,
    run_starts,
    slices,
)
from barwright.operators.components import find_component_roots
from barwright.operators.salting import (
    join_salted_aggregates,
    join_with_salting,
    aggregate_with_salts,
)
from barwright.workspace import ScratchTables, checkpoint

SHINGLE_WORDS = 5
MIN_PERCENT = 75

# 32 bands of 4 values (64 permutations) miss one in 200,000 pairs at 75% similarity, and one in 20 billion at 85%.
BANDS = 32
BAND_ROWS = 4


def near_duplicate_groups(
    docs: DataFrame,
    min_percent: int = MIN_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """Return doc_id, ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept`` for each input row.

    Text is split on ASCII whitespace, with A-Z lowercased. Two documents match if their shingle sets have a
    Jaccard similarity of at least ``min_percent``; every match is verified on the full sets. A text shorter than
    one shingle counts as a single shingle. Null or blank texts never match. Neither do rows with a null doc_id,
    which are kept with a null component. Rows that share a doc_id are treated as one node.
    """
    docs = docs.select(col("doc_id").cast("long"), "text")
    signature_fn = partial(
        _compute_signatures,
        shingle_words=shingle_words,
        bands=bands,
        band_rows=band_rows,
    )
    signatures = checkpoint(
        add_columns(
            docs,
            signature_fn,
            "n_shingles long, digest binary, bands array<long>",
            drop=["text"],
        )
    )
    with ScratchTables(docs.sparkSession) as scratch:
        roots = checkpoint(
            _find_group_roots(docs, signatures, min_percent, shingle_words, scratch)
        )
    component_id = coalesce("root", "doc_id").alias("component_id")
    is_kept = isnull("root").alias("kept")
    return signatures.join(roots, "doc_id", "left").select(
        "doc_id", "n_shingles", component_id, is_kept
    )


def drop_near_duplicates(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Keep the document with the lowest id in each of the `near_duplicate_groups`, with its columns unchanged.

    Rows with the same doc_id and text are deduplicated.
    """
    duplicate_ids = (
        near_duplicate_groups(docs, min_percent).where("NOT kept").select("doc_id")
    )
    keyed_docs = docs.select(
        "doc_id", xxhash64("text").alias("variant"), struct("*").alias("document")
    )
    row_num = row_number().over(
        Window.partitionBy("doc_id", "variant").orderBy("variant")
    )
    return (
        keyed_docs.join(duplicate_ids, "doc_id", "left_anti")
        .withColumn("place", row_num)
        .where("place = 1")
        .select("document.*")
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as one flat array, plus per-text offsets."""
    words = Texts(texts, lower=True).tokens(NON_SPACE_RUNS)
    text_indices, starts, ends = words.windows(shingle_words)
    hashes = mix64(RollingHasher(words.hashes())(starts, ends))
    rows = np.arange(len(texts) + 1)
    offsets = np.searchsorted(text_indices, rows)
    for start, end in zip(offsets, offsets[1:]):
        hashes[start:end].sort()
    distinct = run_starts(text_indices, hashes)
    return hashes[distinct], np.searchsorted(text_indices[distinct], rows)


def min_max_signatures(
    hashes: np.ndarray, starts: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Compute the signature of each non-empty set: its minima under all permutations, followed by its maxima."""
    values = hashes.astype(np.uint32)
    signatures = np.empty((2, num_permutations, len(starts)), np.uint32)
    permuted = np.empty_like(values)
    for i, multiplier in enumerate(
        mix64(np.arange(num_permutations)).astype(np.uint32) | 1
    ):
        np.multiply(values, multiplier, out=permuted)
        signatures[0, i] = np.minimum.reduceat(permuted, starts)
        signatures[1, i] = np.maximum.reduceat(permuted, starts)
    return signatures.reshape(2 * num_permutations, -1).T


def _compute_signatures(
    part: pa.RecordBatch, shingle_words: int, bands: int, band_rows: int
) -> list:
    """Compute each shingle set's size, 128-bit digest and band keys. Values in a band use different permutations."""
    hashes, offsets = shingle_sets(part["text"], shingle_words)
    sizes = np.diff(offsets)
    starts = offsets[:-1][sizes > 0]
    signature_length = bands * band_rows
    signatures = min_max_signatures(hashes, starts, (signature_length + 1) // 2)[
        :, :signature_length
    ]
    keys = np.tile(mix64(np.arange(bands)), (len(starts), 1))
    for row in range(band_rows):
        keys = mix64(keys + signatures[:, row::band_rows])
    digests = np.zeros((len(part), 2), np.uint64)
    digests[sizes > 0] = np.column_stack(
        [np.add.reduceat(values, starts) for values in (hashes, mix64(hashes))]
    )
    band_offsets = np.append(0, np.cumsum(sizes > 0)) * bands
    return [
        sizes,
        [digest.tobytes() for digest in digests],
        list_array(band_offsets, keys.ravel().view(np.int64)),
    ]


def _find_group_roots(
    docs: DataFrame,
    signatures: DataFrame,
    min_percent: int,
    shingle_words: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Map each non-root document to its ``root``, the minimum doc_id in its group."""
    # Deduplicate identical shingle sets first, keeping the lowest doc_id as the representative.
    valid_signatures = signatures.where(
        (col("n_shingles") > 0) & col("doc_id").isNotNull()
    )
    aggregates = F.min("doc_id").alias("node"), first("bands").alias("set_bands")
    representatives = aggregate_with_salts(
        valid_signatures, ["digest"], "doc_id", *aggregates
    )
    exact_edges = join_salted_aggregates(
        valid_signatures, representatives, ["digest"], "doc_id"
    ).select("doc_id", "node")
    members = _bucket_members(
        representatives.selectExpr("node AS doc_id", "set_bands AS bands"), scratch
    )
    texts = scratch.store(
        "texts", docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    verify_pairs = partial(
        _verify_candidate_pairs,
        texts=texts,
        min_percent=min_percent,
        shingle_words=shingle_words,
    )

    # Label each pivot-connected component with its minimum id (its hub). Only edges between components remain to be found.
    pivot_edges = verify_pairs(
        members.select("doc_id", col("pivot").alias("other_id"))
        .where("doc_id != other_id")
        .distinct()
    )
    components = find_component_roots(pivot_edges.union(exact_edges)).toDF(
        "doc_id", "hub"
    )
    unresolved_docs = texts.join(
        _unresolved_bucket_members(members, components), "doc_id"
    )
    cross_component_edges = verify_pairs(
        _prefix_candidates(unresolved_docs, min_percent, shingle_words, scratch)
    )
    component_roots = find_component_roots(
        cross_component_edges.select("hub", "other_hub")
    ).toDF("hub", "root")
    merged = join_with_salting(components, component_roots, ["hub"], "doc_id", "left")
    return merged.select("doc_id", coalesce("root", "hub").alias("root")).union(
        component_roots
    )


def _bucket_members(signatures: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return members of non-singleton buckets. The ``pivot`` is the member with the largest sum of bucket sizes."""
    entries = signatures.select("doc_id", explode("bands").alias("bucket"))
    shared_buckets = aggregate_with_salts(
        entries, ["bucket"], "doc_id", count("*").alias("size")
    ).where("size > 1")
    total_bucket_size = F.sum("size").over(Window.partitionBy("doc_id"))
    members = scratch.store(
        "shared",
        join_salted_aggregates(
            entries, shared_buckets, ["bucket"], "doc_id"
        ).withColumn("company", total_bucket_size),
    )
    pivots = aggregate_with_salts(
        members,
        ["bucket"],
        "doc_id",
        F.max(struct("company", "doc_id"))["doc_id"].alias("pivot"),
    )
    return scratch.store(
        "members",
        join_salted_aggregates(members, pivots, ["bucket"], "doc_id").drop("company"),
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, min_percent: int, shingle_words: int
) -> DataFrame:
    """Return the (doc_id, other_id) pairs whose exact Jaccard similarity is at least ``min_percent``."""

    def check_similarity(part: pa.RecordBatch) -> list[list[bool]]:
        sets_by_column = (
            shingle_sets(part[name], shingle_words) for name in ("text", "other_text")
        )
        matches = []
        for left, right in zip(
            *(np.split(hashes, offsets[1:-1]) for hashes, offsets in sets_by_column)
        ):
            overlap = len(np.intersect1d(left, right, assume_unique=True))
            matches.append(
                overlap > 0
                and 100 * overlap >= min_percent * (len(left) + len(right) - overlap)
            )
        return [matches]

    def split_by_text_bytes(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return slices(
            batch,
            sum(
                pc.binary_length(batch[n]).fill_null(0).to_numpy()
                for n in ("text", "other_text")
            ),
        )

    text_pairs = join_with_salting(
        pairs, texts.toDF("other_id", "other_text"), ["other_id"], "doc_id"
    ).join(texts, "doc_id")
    text_cols = ["text", "other_text"]
    compared_pairs = add_columns(
        text_pairs,
        check_similarity,
        "linked boolean",
        text_cols,
        drop=text_cols,
        cut=split_by_text_bytes,
    )
    return compared_pairs.where("linked").select(*pairs.columns)


def _unresolved_bucket_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of buckets that may have undetected edges. Documents sharing a ``hub`` are already connected."""
    members = (
        members.where("size > 2")
        .join(components, "doc_id", "left")
        .withColumn("hub", coalesce("hub", "doc_id"))
    )
    unresolved_buckets = aggregate_with_salts(
        members, ["bucket"], "doc_id", (F.min("hub") < F.max("hub")).alias("divided")
    ).where("divided")
    return (
        join_salted_aggregates(members, unresolved_buckets, ["bucket"], "doc_id")
        .select("doc_id", "hub")
        .distinct()
    )


def _prefix_candidates(
    docs: DataFrame, min_percent: int, shingle_words: int, scratch: ScratchTables
) -> DataFrame:
    """Generate all cross-component candidate pairs using prefix and positional filtering.

    With shingles ordered rarest first, the overlap of two sets is bounded by the shingles either has remaining at
    their first common shingle (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). This
    gives each shingle of a set a ``reach``: the maximum size of a matching set for which it can be the first common
    shingle. Shingles from widely shared passages sort last, so their reach is too small to generate pairs.
    """

    def compute_shingles(part: pa.RecordBatch) -> list:
        hashes, offsets = shingle_sets(part["text"], shingle_words)
        return [np.diff(offsets), list_array(offsets, hashes.view(np.int64))]

    doc_shingles = scratch.store(
        "sets",
        add_columns(
            docs, compute_shingles, "size long, shingles array<long>", drop=["text"]
        ),
    )
    entries = doc_shingles.select(
        "doc_id", "hub", "size", explode("shingles").alias("shingle")
    )
    aggregates = count("*").alias("holders"), (F.min("hub") < F.max("hub")).alias(
        "divided"
    )
    shared_shingles = aggregate_with_salts(
        entries, ["shingle"], "doc_id", *aggregates
    ).where("divided")
    max_overlap = (
        row_number()
        .over(Window.partitionBy("doc_id").orderBy(desc("holders"), "shingle"))
        .cast("long")
    )
    max_other_size = floor(max_overlap * (100 + min_percent) / min_percent) - col(
        "size"
    )
    entries = join_salted_aggregates(
        entries, shared_shingles, ["shingle"], "doc_id"
    ).select(*entries.columns, max_other_size.alias("reach"))
    probe_prefixes = scratch.store(
        "prefixes", entries.where(100 * col("reach") >= min_percent * col("size"))
    )
    index_prefixes = probe_prefixes.where("reach >= size").toDF(
        "other_id", "other_hub", "other_size", "shingle", "other_reach"
    )

    # Join to per-component aggregates first to avoid a quadratic self-join within a large component.
    component_bounds = index_prefixes.groupBy("shingle", "other_hub").agg(
        F.min("other_size").alias("least_size"),
        F.max("other_reach").alias("most_reach"),
    )
    bounds_filter = (
        "hub != other_hub AND least_size <= least(size, reach) AND size <= most_reach"
    )
    pairs = (
        join_with_salting(probe_prefixes, component_bounds, ["shingle"], "doc_id")
        .where(bounds_filter)
        .join(index_prefixes, ["shingle", "other_hub"])
    )
    is_other_smaller = array("other_size", "other_id") < array("size", "doc_id")
    pairs = pairs.where(is_other_smaller).where(
        "other_size <= reach AND size <= other_reach"
    )
    return scratch.store(
        "candidates", pairs.select("doc_id", "hub", "other_id", "other_hub").distinct()
    )
