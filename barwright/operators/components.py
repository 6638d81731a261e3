"""Connected components of a graph whose nodes are names."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from barwright.operators.salting import (
    join_salted_aggregates,
    join_with_salting,
    aggregate_with_salts,
)
from barwright.workspace import checkpoint, iterate_until_done


def find_component_roots(links: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest name in its component.

    Roots have no row of their own. The graph is flattened by alternating large-star and small-star
    steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), so even long chains
    converge in few iterations. Before each iteration, every task contracts the edges in its own
    partition, one batch at a time.
    """
    endpoint_cols = links.columns
    links = links.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    steps = [_contract_edges, lambda graph: _small_star(checkpoint(_large_star(graph)))]
    return iterate_until_done(
        links.where(col("node") != col("root")), steps, _is_star_forest
    )


def build_star_edges(names: pa.Array, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Build a minimal edge list with the same connected components as the input edges.

    ``left`` and ``right`` are indices into ``names``. Each node is linked to the first name in its component.
    """
    roots = np.arange(len(names))
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    nodes = np.flatnonzero(roots != np.arange(len(names)))
    return pa.table({"node": names.take(nodes), "root": names.take(roots[nodes])})


def _contract_edges(links: DataFrame) -> DataFrame:
    """Contract edges per batch. Sorting makes the batches and their output deterministic on task retry."""
    return (
        links.sortWithinPartitions("root", "node")
        .mapInArrow(_flatten_batches, links.schema)
        .distinct()
    )


def _flatten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = pa.concat_arrays(batch.columns).unique().sort()
        yield from build_star_edges(
            names, *(pc.index_in(column, names).to_numpy() for column in batch.columns)
        ).to_batches()


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own minimum root, if it has one."""
    min_roots = links.groupBy("node").agg(F.min("root")).toDF("root", "least")
    joined = join_with_salting(links, min_roots, ["root"], "node", "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Keep only each node's minimum root, and link its other roots to that minimum."""
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = join_salted_aggregates(
        links,
        aggregate_with_salts(links, ["node"], "root", F.min("root").alias("least")),
        ["node"],
        "root",
    )
    return joined.select(node.alias("node"), col("least").alias("root")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Check whether every non-root node appears in exactly one edge, making each component a star."""
    endpoints = links.select("node", lit(True).alias("is_node")).union(
        links.select("root", lit(False))
    )
    return (
        endpoints.groupBy("node")
        .agg((bool_or("is_node") & (count("*") > 1)).alias("deep"))
        .where("deep")
        .isEmpty()
    )
