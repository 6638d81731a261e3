"""Approximate nearest neighbours by an adaptive scan of dimensions in inverted lists.

After a random rotation, the first d of D coordinates are a random sample of a vector, so a partial distance
estimates the whole one with a known error (Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search:
with Reliable and Efficient Distance Comparison Operations", 2023). The index keeps rotated vectors in blocks of
columns. A scan adds one block at a time, and abandons a candidate as soon as a hypothesis test says that it lies
beyond the query's k-th neighbour so far. The survivors are measured exactly, on the original vectors.

Queries grow with the table, so they are shuffled to the lists that they probe; only centroids are broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    col,
    desc,
    explode,
    forall,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from barwright.llm.frames import add_columns
from barwright.llm.texts import (
    list_array,
    counts_to_offsets,
    run_starts,
    expand_group_indices,
)
from barwright.workspace import checkpoint

# The most rows from which centroids and the number of probes are learned. Every row is indexed.
MAX_SAMPLE_ROWS = 32_768

TARGET_RECALL = 0.97
BLOCK_DIMENSIONS = 16

# The test's margin, in units of the estimate's error. The paper finds that 2.1 loses almost no neighbour.
SIGNIFICANCE = 2.1

# A task meets at most about this many vectors and this many queries at a time, however popular a list is.
CELL_ROWS = 4096

_TILE_ROWS = 512
_TRIAL_QUERIES = 500
_SAMPLE_ROWS_PER_LIST = 16
_KMEANS_PASSES = 10
_ROUNDING_SLACK = 1e-12
_PAIRS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """``rows`` (vec_id, vector, list_id, blocks), the broadcast (rotation, centroids), and the size of each list."""

    rows: DataFrame
    geometry: Broadcast
    list_sizes: np.ndarray
    probes: int

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        significance: float = SIGNIFICANCE,
        cell_rows: int = CELL_ROWS,
    ) -> DataFrame:
        """The ``k`` nearest rows found for each query (vec_id, embedding): query_id, rank, vec_id, score.

        The score is the Euclidean distance in double precision; ties go to the smaller vec_id. A row is no
        candidate for the query with its id. A query gets fewer than ``k`` rows only if there are no more.
        The nearest lists are scanned first, to give the tests in all other lists a radius to work with.
        Of queries with one id, that with the least vector is asked.
        """
        queries = (
            _filter_valid_embeddings(queries, len(self.geometry.value[0]))
            .groupBy("vec_id")
            .agg(F.min("vector").alias("vector"))
        )
        routed = checkpoint(self._route(queries, k))
        near = routed.withColumns({"lists": col("near_lists"), "radius": lit(math.inf)})
        best = checkpoint(
            _select_top_k(self._scan(near, k, significance, cell_rows), k)
        )
        radii = best.where(col("rank") == k).select(
            col("query_id").alias("vec_id"), col("score").alias("radius")
        )
        far = (
            routed.join(radii, "vec_id", "left")
            .fillna(math.inf, "radius")
            .withColumn("lists", col("far_lists"))
        )
        return _select_top_k(
            self._scan(far, k, significance, cell_rows).unionByName(best.drop("rank")),
            k,
        )

    def exact_search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Like `search`, but in all lists and abandoning nothing: brute force, in cells."""
        everywhere = VectorIndex(
            self.rows, self.geometry, self.list_sizes, len(self.list_sizes)
        )
        return everywhere.search(queries, k, significance=math.inf)

    def recall(self, queries: DataFrame, k: int = 10) -> float:
        """The share of the true neighbours that `search` finds; 1 if there are none."""
        found = self.search(queries, k).select(
            "query_id", "vec_id", lit(1).alias("found")
        )
        share = (
            self.exact_search(queries, k)
            .join(found, ["query_id", "vec_id"], "left")
            .fillna(0)
            .agg(avg("found"))
        )
        return 1.0 if (value := share.first()[0]) is None else value

    def _route(self, queries: DataFrame, k: int) -> DataFrame:
        geometry = self.geometry
        sizes = self.list_sizes
        probes = self.probes

        def route(part: pa.RecordBatch) -> list[pa.Array]:
            distances = _squared_distances(
                _to_matrix(part["vector"]), geometry.value[1]
            )
            order = np.argsort(distances, axis=1, kind="stable").astype(np.int32)
            near = np.cumsum(sizes[order], axis=1) - sizes[order] <= 20 * k
            far = ~near & (np.arange(len(sizes)) < probes)
            return [
                list_array(counts_to_offsets(chosen.sum(axis=1)), order[chosen])
                for chosen in (near, far)
            ]

        return add_columns(
            queries,
            route,
            "near_lists array<int>, far_lists array<int>",
            ["vector"],
            cut=_iter_tiles,
        )

    def _scan(
        self, queries: DataFrame, k: int, significance: float, cell_rows: int
    ) -> DataFrame:
        """Each query's best in each cell. A list is a grid of cells, by parts of its rows and of its visitors."""
        visits = queries.select(
            "vec_id", "vector", "radius", explode("lists").alias("list_id")
        )
        geometry = self.geometry
        visitors = np.zeros_like(self.list_sizes)
        for list_id, count in visits.groupBy("list_id").count().collect():
            visitors[list_id] = count
        # A list that holds a crowd is also cut down to twice the average, so that it holds up no task.
        part_rows = min(cell_rows, int(2 * self.list_sizes.mean()) + 1)
        row_parts = get(lit(-(-self.list_sizes // part_rows)), "list_id")
        query_parts = get(lit(-(-visitors // cell_rows)), "list_id")

        def dealt(
            rows: DataFrame,
            own: str,
            own_parts: Column,
            other: str,
            other_parts: Column,
        ) -> GroupedData:
            rows = rows.where(other_parts > 0).withColumn(
                own, pmod(xxhash64("vec_id"), own_parts)
            )
            copied = rows.withColumn(other, explode(sequence(lit(0), other_parts - 1)))
            return copied.groupBy("list_id", "row_part", "query_part")

        def scan(rows: pa.Table, asked: pa.Table) -> pa.Table:
            return _scan_cell(rows, asked, geometry.value[0], k, significance)

        members = self.rows.withColumn("variant", xxhash64("vector"))
        members = dealt(members, "row_part", row_parts, "query_part", query_parts)
        cells = members.cogroup(
            dealt(visits, "query_part", query_parts, "row_part", row_parts)
        )
        return cells.applyInArrow(scan, _PAIRS_SCHEMA)


def build_index(
    embeddings: DataFrame,
    k: int = 10,
    target_recall: float = TARGET_RECALL,
    max_sample_rows: int = MAX_SAMPLE_ROWS,
    seed: int = 0,
) -> VectorIndex:
    """Index all rows (vec_id, embedding) in as many lists as the root of their number, if the sample allows.

    The number of probes is the least that finds ``target_recall`` of the ``k`` true neighbours within the sample,
    so clustered data is searched in few lists and shapeless data in many. Rows take no part, as queries either,
    if their id is null, or their vector is null, zero, not of the commonest length, or has a null or non-finite
    component. An id that has several rows counts once, with the nearest of them.
    """
    lengths = (
        _filter_valid_embeddings(embeddings)
        .groupBy(F.size("vector").alias("length"))
        .count()
    )
    dimensions, count = lengths.orderBy(desc("count"), "length").first() or (1, 0)
    rows = _filter_valid_embeddings(embeddings, dimensions)
    chance = np.random.default_rng(seed)
    drawn = rows.orderBy(xxhash64("vec_id", lit(seed))).limit(max_sample_rows).toArrow()
    sample = _to_matrix(drawn["vector"]) if count else np.zeros((1, dimensions))

    # The rows that try the probes out are kept from the centroids, as nearly all real queries are.
    trials = min(_TRIAL_QUERIES, len(sample) // 4)
    centroids = _kmeans(
        sample[trials:],
        max(1, min(math.isqrt(count), len(sample) // _SAMPLE_ROWS_PER_LIST)),
    )
    rotation = np.linalg.qr(chance.standard_normal((dimensions, dimensions)))[0]
    geometry = embeddings.sparkSession.sparkContext.broadcast((rotation, centroids))

    def assign(part: pa.RecordBatch) -> list:
        (turn, centres), vectors = geometry.value, _to_matrix(part["vector"])
        return [
            _nearest_centroids(vectors, centres).astype(np.int32),
            _column_blocks(vectors @ turn),
        ]

    indexed = checkpoint(
        add_columns(
            rows,
            assign,
            "list_id int, blocks array<array<double>>",
            ["vector"],
            cut=_iter_tiles,
        )
    )
    sizes = np.zeros(len(centroids), np.int64)
    for list_id, size in indexed.groupBy("list_id").count().collect():
        sizes[list_id] = size
    return VectorIndex(
        indexed,
        geometry,
        sizes,
        _estimate_probe_count(sample, trials, centroids, k, target_recall),
    )


def _filter_valid_embeddings(
    embeddings: DataFrame, dimensions: int | None = None
) -> DataFrame:
    """The rows that take part. NaN sorts above all numbers, so the extremes of a vector show whether it is finite."""
    rows = embeddings.select(
        col("vec_id").cast("long"), col("embedding").alias("vector")
    )
    least = array_min("vector")
    most = array_max("vector")
    finite = (
        (least > -math.inf)
        & (most < math.inf)
        & forall("vector", lambda component: component.isNotNull())
    )
    rows = rows.where(col("vec_id").isNotNull() & finite & ((least != 0) | (most != 0)))
    return rows if dimensions is None else rows.where(F.size("vector") == dimensions)


def _select_top_k(pairs: DataFrame, k: int) -> DataFrame:
    pairs = pairs.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return pairs.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _iter_tiles(rows: pa.RecordBatch | pa.Table) -> Iterator[pa.RecordBatch | pa.Table]:
    return (rows.slice(start, _TILE_ROWS) for start in range(0, len(rows), _TILE_ROWS))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(vectors).cast(pa.float64()).to_numpy().reshape(len(vectors), -1)
    )


def _column_blocks(rotated: np.ndarray) -> pa.ListArray:
    widths = np.diff([*range(0, rotated.shape[1], BLOCK_DIMENSIONS), rotated.shape[1]])
    blocks = list_array(
        counts_to_offsets(np.tile(widths, len(rotated))), rotated.ravel()
    )
    return list_array(np.arange(len(rotated) + 1) * len(widths), blocks)


def _block_matrices(rows: pa.Table) -> list[np.ndarray]:
    """One contiguous matrix per block of columns."""
    return [
        _to_matrix(pc.list_element(rows["blocks"], block))
        for block in range(len(rows["blocks"][0]))
    ]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _squared_norms(left)[:, None] + _squared_norms(right) - 2 * left @ right.T


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    parts = np.array_split(vectors, len(vectors) // _TILE_ROWS + 1)
    return np.concatenate(
        [_squared_distances(part, centroids).argmin(axis=1) for part in parts]
    )


def _kmeans(sample: np.ndarray, lists: int) -> np.ndarray:
    """Lloyd's iterations on a sample in random order."""
    centroids = sample[:lists].copy()
    for _ in range(_KMEANS_PASSES):
        nearest = _nearest_centroids(sample, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        counts = np.bincount(nearest, minlength=len(centroids))
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _estimate_probe_count(
    sample: np.ndarray, trials: int, centroids: np.ndarray, k: int, target_recall: float
) -> int:
    """Neighbours in a sample are farther off than in the whole table, so this errs toward more probes."""
    homes = _nearest_centroids(sample, centroids)
    needed = []
    for trial in range(trials):
        query = sample[trial : trial + 1]
        distances = _squared_distances(query, sample)[0]
        distances[trial] = math.inf
        neighbours = np.argpartition(distances, min(k, len(sample) - 1))[
            : min(k, len(sample) - 1)
        ]
        to_centroids = _squared_distances(query, centroids)[0]
        needed += (
            (to_centroids <= to_centroids[homes[neighbours], None]).sum(axis=1).tolist()
        )
    return (
        int(np.quantile(needed, target_recall, method="higher"))
        if needed
        else len(centroids)
    )


def _scan_cell(
    rows: pa.Table, queries: pa.Table, rotation: np.ndarray, k: int, significance: float
) -> pa.Table:
    """The ``k`` best of one cell for each query. Each tile of rows tightens the radii for the next."""
    rows = rows.sort_by([("vec_id", "ascending"), ("variant", "ascending")])
    results = []
    rows = rows.take(run_starts(rows["vec_id"].to_numpy(), rows["variant"].to_numpy()))
    for asked in _iter_tiles(queries):
        query_ids, vectors = asked["vec_id"].to_numpy(), _to_matrix(asked["vector"])
        blocks = [
            vectors @ rotation[:, at : at + BLOCK_DIMENSIONS]
            for at in range(0, len(rotation), BLOCK_DIMENSIONS)
        ]
        radii = asked["radius"].to_numpy().copy()
        best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        for tile in _iter_tiles(rows):
            ids = tile["vec_id"].to_numpy()
            askers, found = prune_candidate_pairs(
                blocks, _block_matrices(tile), radii, k + 1, significance
            )
            askers, found = (
                side[query_ids[askers] != ids[found]] for side in (askers, found)
            )
            scores = np.sqrt(
                _pair_distances(vectors, _to_matrix(tile["vector"]), askers, found)
            )
            askers, ids, scores = map(
                np.concatenate, zip(best, (askers, ids[found], scores))
            )
            order = np.lexsort((ids, scores, askers))
            ranks = expand_group_indices(
                np.diff(run_starts(askers[order]), append=len(order))
            )[1]
            best = tuple(column[order[ranks < k]] for column in (askers, ids, scores))
            np.minimum.at(
                radii, askers[order[ranks == k - 1]], scores[order[ranks == k - 1]]
            )
        results.append(
            pa.record_batch(
                {"query_id": query_ids[best[0]], "vec_id": best[1], "score": best[2]}
            )
        )
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    return pa.Table.from_batches(results, schema)


def prune_candidate_pairs(
    query_blocks: list[np.ndarray],
    row_blocks: list[np.ndarray],
    radii: np.ndarray,
    keep: int,
    significance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """The pairs (query, row) that pass the test after every block, and are among their query's ``keep`` nearest.

    After d of D dimensions, a pair goes if its partial distance exceeds radius² · d/D · (1 + significance/√d)².
    """
    seen = np.cumsum([block.shape[1] for block in query_blocks])
    shares = np.minimum(1, seen / seen[-1] * (1 + significance / np.sqrt(seen)) ** 2)
    slack = _ROUNDING_SLACK * sum(map(_squared_norms, query_blocks))
    limits = radii**2 * (1 + _ROUNDING_SLACK)

    distances = _squared_distances(query_blocks[0], row_blocks[0])
    askers, found = np.nonzero(distances <= (limits * shares[0] + slack)[:, None])
    partial = distances[askers, found]
    for share, query_block, row_block in zip(
        shares[1:], query_blocks[1:], row_blocks[1:]
    ):
        # While most pairs are alive, a matrix product is cheaper than picking them out.
        if 16 * len(askers) > distances.size:
            partial += _squared_distances(query_block, row_block)[askers, found]
        else:
            partial += _pair_distances(query_block, row_block, askers, found)
        alive = partial <= (limits * share + slack)[askers]
        askers = askers[alive]
        found = found[alive]
        partial = partial[alive]

    distances.fill(math.inf)
    distances[askers, found] = partial
    farthest = np.sort(distances, axis=1)[:, :keep][:, -1]
    alive = partial <= (farthest * (1 + _ROUNDING_SLACK) + slack)[askers]
    return askers[alive], found[alive]


def _pair_distances(
    left: np.ndarray, right: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Squared distances of chosen pairs, from their differences and a few at a time."""
    pieces = len(left_rows) // CELL_ROWS + 1
    pairs = zip(np.array_split(left_rows, pieces), np.array_split(right_rows, pieces))
    return np.concatenate(
        [np.square(left[ours] - right[theirs]).sum(axis=1) for ours, theirs in pairs]
    )
