"""Extract the main text of web pages by removing each site's template.

Content repeated across a site's pages is treated as its template, regardless of markup (Gibson, Punera and Tomkins,
"The Volume and Evolution of Web Page Templates", 2005). The first pass hashes each page's block subtrees, Spark
counts the hashes per host, and a second pass removes the frequent subtrees. Elements marked as navigation,
ads or similar boilerplate are also removed, since they may differ on every page.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    create_map,
    inline,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    size,
    xxhash64,
)

from barwright.llm.frames import (
    MAX_BROADCAST_BYTES,
    add_columns,
    materialize_with_size,
    pack_other_columns,
)
from barwright.llm.html_page import ARTICLE, SIDE, UNMARKED, Page, text_hash
from barwright.operators.salting import join_with_salting
from barwright.workspace import checkpoint

# Minimum count and fraction of a host's pages for a subtree to be part of its template, by zone. Thresholds
# are high inside articles, where authors may repeat themselves. They are low for subtrees that some pages
# mark as side content, so a rotating ad is also detected on pages that leave it unmarked.
RECURRENCE_THRESHOLDS = {ARTICLE: (6, 0.8), UNMARKED: (3, 0.5), SIDE: (3, 0.05)}

_FINGERPRINT_SCHEMA = "page long, subtrees array<struct<hash: long, zone: string>>"


def detect_site_templates(
    pages_df: DataFrame,
    thresholds: Mapping[str, tuple[int, float]] = RECURRENCE_THRESHOLDS,
) -> DataFrame:
    """Return each ``host`` with its ``template``, the hashes of subtrees that recur across its pages.

    Pages are deduplicated by main text, so copies of an article are not mistaken for a template. Regardless of host
    size, a template is bounded by the average number of hashes per page divided by the smallest fraction threshold.
    """

    def compute_fingerprints(batch: pa.RecordBatch) -> list[list]:
        parsed_pages = list(map(Page, batch["text"].to_pylist()))
        content_hashes = [text_hash(page.main_text()) for page in parsed_pages]
        return [
            content_hashes,
            [sorted(set(page.subtrees().values())) for page in parsed_pages],
        ]

    html_df = pages_df.select(
        _extract_host("url").alias("host"), col("html").alias("text")
    ).where(col("host").isNotNull())
    fingerprints_df = add_columns(
        html_df, compute_fingerprints, _FINGERPRINT_SCHEMA, drop=["text"]
    )
    deduped_df = checkpoint(
        fingerprints_df.groupBy("host", "page").agg(F.min("subtrees").alias("subtrees"))
    )
    threshold_map = create_map(
        *(
            lit(item)
            for zone, (count, fraction) in thresholds.items()
            for item in (zone, [count, fraction])
        )
    )
    min_count, min_fraction = (threshold_map[col("zone")][i] for i in range(2))
    counts_df = (
        deduped_df.select("host", inline("subtrees"))
        .groupBy("host", "hash", "zone")
        .count()
    )
    counts_df = checkpoint(counts_df.where(col("count") >= min_count))
    host_sizes_df = deduped_df.groupBy("host").agg(F.count("*").alias("pages"))
    recurring_df = join_with_salting(counts_df, host_sizes_df, ["host"], "hash").where(
        col("count") >= min_fraction * col("pages")
    )
    return recurring_df.groupBy("host").agg(collect_set("hash").alias("template"))


def extract_main_text(
    pages_df: DataFrame,
    templates_df: DataFrame | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Replace ``html`` in each row (url, html, ...) with ``text`` containing the article's blocks, one per line.

    ``templates_df`` defaults to the result of `detect_site_templates` on these pages. It is broadcast if its measured
    size is within ``max_broadcast_bytes``; otherwise a salted join on host is used. HTML entities are decoded and
    whitespace within a block is collapsed. Null, empty or boilerplate-only HTML yields empty text, and malformed HTML
    is parsed on a best-effort basis. Pages whose URL has no host are cleaned by markup alone. Duplicate rows are kept.
    """
    templates_df = (
        detect_site_templates(pages_df) if templates_df is None else templates_df
    )
    templates_df, size_bytes = materialize_with_size(
        templates_df, octet_length("host") + 8 * size("template") + 64
    )
    df = pages_df.select(
        pack_other_columns(pages_df, "html", "text").alias("page"),
        _extract_host("url").alias("host"),
        xxhash64("url", "html").alias("fetch"),
        col("html").alias("text"),
    )
    if size_bytes <= max_broadcast_bytes:
        df = df.join(broadcast(templates_df), "host", "left")
    else:
        df = join_with_salting(df, templates_df, ["host"], "fetch", "left")

    def extract_text(batch: pa.RecordBatch) -> list[list[str]]:
        pairs = zip(batch["text"].to_pylist(), batch["template"].to_pylist())
        return [[Page(html).main_text(set(template or ())) for html, template in pairs]]

    input_cols = ["text", "template"]
    return add_columns(
        df.select("page", *input_cols),
        extract_text,
        "text string",
        input_cols,
        input_cols,
    ).select("page.*", "text")


def _extract_host(url_col: str) -> Column:
    host = regexp_extract(
        lower(url_col), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    return nullif(host, lit(""))
