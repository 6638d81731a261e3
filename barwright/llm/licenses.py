"""Detect license text in documents using only built-in DataFrame functions.

A license is a small part of a document, so whole-document similarity cannot detect it. Instead, documents are
split into windows with 50% overlap, and templates into windows at every offset. The windows' MinHash band keys
are joined to a broadcast index to find candidate templates and their approximate positions. Only the candidate
region of the document is shuffled, and each match is verified by exact containment of the template's shingles.
"""

import math
import random
import re
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    sequence,
    shiftright,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from barwright.llm.frames import MAX_BROADCAST_BYTES
from barwright.llm.license_templates import TEMPLATES, Template

SHINGLE_WORDS = 3
MIN_CONTAINMENT = 0.8

# Maximum false negative probability for a pair of similar windows. A match usually has many such pairs.
MISS_PROBABILITY = 1e-4

_SEPARATORS = r"[^\p{L}\p{N}]+"
_HASH_MASK = (1 << 31) - 1
_INDEX_ENTRY_BYTES = 40


class LshConfig(NamedTuple):
    """LSH parameters: window ``width`` in shingles, MinHash ``rows`` per band and target Jaccard ``similarity``."""

    width: int
    rows: int
    similarity: float

    def bands(self, miss_probability: float) -> int:
        """Return the smallest band count b such that (1 - similarity ** rows) ** b <= ``miss_probability``."""
        return math.ceil(
            math.log(miss_probability) / math.log(1 - self.similarity**self.rows)
        )


# A single-shingle notice has similarity 1/4 to a four-shingle window that contains it.
NOTICE_LSH_CONFIG = LshConfig(width=4, rows=1, similarity=1 / 4)

# A window in a copy that retains 80% of its shingles has similarity 2/3; the lower threshold allows for insertions.
PASSAGE_LSH_CONFIG = LshConfig(width=12, rows=2, similarity=1 / 2)

# A template with this many shingles covers a full passage window of the document at any alignment.
_PASSAGE_SHINGLES = PASSAGE_LSH_CONFIG.width * 3 // 2


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
    miss_probability: float = MISS_PROBABILITY,
    max_index_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per document and matched template: doc_id, ``license``, ``template`` and ``containment``.

    Text is tokenized into lowercase runs of letters and digits. A passage matches if a document region four times
    its length contains at least ``min_containment`` of its three-word shingles. A notice (under 20 words) must match
    in full, since a one-word difference may indicate another license. Texts and templates that are null or have
    fewer than three words never match. Rows that share a doc_id, including null, are reported together.

    If the index would exceed ``max_index_bytes``, templates are split into batches under that size, one pass each.
    """
    batches, batch_bytes = [[]], 0
    bytes_per_word = _INDEX_ENTRY_BYTES * max(
        config.bands(miss_probability)
        for config in (NOTICE_LSH_CONFIG, PASSAGE_LSH_CONFIG)
    )
    for template in dict.fromkeys(templates):
        template_bytes = bytes_per_word * len(
            re.findall(r"[^\W_]+", template.text or "")
        )
        if batch_bytes and batch_bytes + template_bytes > max_index_bytes:
            batches, batch_bytes = [*batches, []], 0
        batches[-1].append(template)
        batch_bytes += template_bytes
    return reduce(
        DataFrame.union,
        (_scan(docs, batch, min_containment, miss_probability) for batch in batches),
    )


def _scan(
    docs: DataFrame,
    templates: Sequence[Template],
    min_containment: float,
    miss_probability: float,
) -> DataFrame:
    catalogue = _build_template_catalogue(docs.sparkSession, templates)
    index = _band_keys(catalogue, miss_probability, every_offset=True).where(
        "width = own_width"
    )
    index = broadcast(
        index.select("key", "number", "size", col("start").alias("offset"))
    )

    windows = _band_keys(
        docs.select("doc_id", _tokenize("text").alias("words")),
        miss_probability,
        every_offset=False,
    )
    # Align regions to a grid so that collisions from one occurrence map to the same region and are deduplicated.
    size = col("size")
    region_start = greatest(
        (floor((col("start") - col("offset")) / size) - 1) * size, lit(0)
    ).cast("int")
    region = array_join(
        F.slice("words", region_start + 1, 4 * size + PASSAGE_LSH_CONFIG.width), " "
    ).alias("region")
    candidates = (
        windows.join(index, "key").select("doc_id", "number", region).distinct()
    )

    candidates = candidates.withColumn("found", split("region", " ")).join(
        broadcast(catalogue), "number"
    )
    containment = F.size(array_intersect("wanted", _shingles("found"))) / F.size(
        "wanted"
    )
    scores = candidates.groupBy("doc_id", "license", "template", "own_width").agg(
        F.max(containment).alias("containment")
    )
    threshold = when(col("own_width") == NOTICE_LSH_CONFIG.width, 1.0).otherwise(
        min_containment
    )
    return scores.where(col("containment") >= threshold).drop("own_width")


def _tokenize(text_col: str) -> Column:
    return array_remove(split(lower(coalesce(text_col, lit(""))), _SEPARATORS), "")


def _map_shingles(words_col: str, func) -> Column:
    """Apply ``func`` to the words of each shingle."""
    first_words = F.slice(
        words_col, 1, greatest(F.size(words_col) - SHINGLE_WORDS + 1, lit(0))
    )
    return transform(
        first_words,
        lambda word, pos: func(
            word, *(get(words_col, pos + i) for i in range(1, SHINGLE_WORDS))
        ),
    )


def _shingles(words_col: str) -> Column:
    return _map_shingles(words_col, lambda *words: concat_ws(" ", *words))


def _build_template_catalogue(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    """Build a DataFrame of templates with their words, shingle count, distinct shingles and window width."""
    rows = array(
        *(struct(lit(i), *map(lit, template)) for i, template in enumerate(templates))
    )
    rows = rows.cast(
        "array<struct<number: int, template: string, license: string, text: string>>"
    )
    tokenized = (
        spark.range(1, numPartitions=1)
        .select(inline(rows))
        .withColumn("words", _tokenize("text"))
        .drop("text")
    )
    size = F.size("words") - SHINGLE_WORDS + 1
    width = when(size >= _PASSAGE_SHINGLES, PASSAGE_LSH_CONFIG.width).otherwise(
        NOTICE_LSH_CONFIG.width
    )
    catalogue = tokenized.withColumns(
        {"size": size, "own_width": width, "wanted": array_distinct(_shingles("words"))}
    )
    return catalogue.where("size > 0")


def _band_keys(df: DataFrame, miss_probability: float, every_offset: bool) -> DataFrame:
    """Return one row per band and window of ``words``, with the window ``width`` and ``start`` and the band ``key``.

    Bands are exploded into rows rather than columns to keep the generated loop small enough for the JVM to compile.
    """
    rng = random.Random(0)
    configs = (NOTICE_LSH_CONFIG, PASSAGE_LSH_CONFIG)
    multiplier_cols = [
        f"multiplier_{row}" for row in range(max(config.rows for config in configs))
    ]
    bands = [
        struct(
            lit(config.width).alias("width"),
            *(
                lit(rng.randrange(1, _HASH_MASK, 2)).alias(name)
                for name in multiplier_cols
            ),
        )
        for config in configs
        for _ in range(config.bands(miss_probability))
    ]
    hashes = _map_shingles(
        "words", lambda *words: xxhash64(*words).bitwiseAND(_HASH_MASK)
    )
    banded = df.withColumn("hashes", hashes).select("*", inline(array(*bands)))
    stride = lit(1) if every_offset else shiftright("width", 1)
    max_start = greatest(F.size("hashes") - col("width") + stride - 1, lit(0))
    windows = banded.withColumn("start", explode(sequence(lit(0), max_start, stride)))

    def hash_band(config: LshConfig) -> Column:
        window_hashes = [
            get("hashes", col("start") + offset) for offset in range(config.width)
        ]
        permuted = (
            [(h * col(m)).bitwiseAND(_HASH_MASK) for h in window_hashes]
            for m in multiplier_cols
        )
        return xxhash64(
            multiplier_cols[0], *[least(*values) for values in permuted][: config.rows]
        )

    return windows.withColumn(
        "key",
        when(
            col("width") == NOTICE_LSH_CONFIG.width, hash_band(NOTICE_LSH_CONFIG)
        ).otherwise(hash_band(PASSAGE_LSH_CONFIG)),
    )
