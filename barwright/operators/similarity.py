"""Market-wide similarity search for tickers with correlated returns.

A ticker's *profile* is its vector of recent returns, mean-centred and normalised to unit length. The
correlation of two tickers is then the dot product of their profiles.

Candidate pairs are never materialised as rows. Exact search puts all profiles in one bucket; approximate
search buckets them by random-hyperplane locality-sensitive hashing, or LSH (Charikar, "Similarity Estimation
Techniques from Rounding Algorithms", 2002). Buckets are split into blocks, and each task multiplies one
pair of blocks (a *tile*) and emits only matches that meet the threshold. The caller chooses the method;
it never switches automatically with the input size.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from barwright.functions.dates import date_literal
from barwright.operators.bars import daily_bars, get_latest_dates, filter_priced_bars
from barwright.operators.components import find_component_roots, build_star_edges
from barwright.operators.files import landed_dates, file_date_between
from barwright.operators.skew import salted_join
from barwright.session import get_shuffle_partitions
from barwright.sources.schemas import DOUBLE, STRING, schema_of
from barwright.workspace import checkpoint

NUM_RETURNS = 60
CORRELATION_THRESHOLD = 0.9

# Profiles on each side of a tile. The product of two such blocks takes 32 MB.
BLOCK_SIZE = 2048

_MIN_BITS = 8
_INITIAL_PASS_BANDS = 4
_SEED = 7

_PAIR_SCHEMA = schema_of(one=STRING, other=STRING, score=DOUBLE)
_LINK_SCHEMA = schema_of(node=STRING, root=STRING)

# Builds output rows from a tile's tickers, the left and right indices of each match, and the match scores.
PairEmitter = Callable[[pa.Array, np.ndarray, np.ndarray, np.ndarray], pa.Table]


def build_return_profiles(raw: DataFrame, returns: int = NUM_RETURNS) -> DataFrame:
    """Build a ``profile`` for each ticker with a close in every recent session and non-constant returns."""
    closes = col("closes")
    daily_returns = col("moves")
    profiles = (
        _get_latest_closes(raw, returns + 1)
        .groupBy("ticker")
        .agg(sort_array(collect_list(struct("date", "close")))["close"].alias("closes"))
        .where(F.size(closes) == returns + 1)
        .withColumn(
            "moves",
            transform(
                F.slice(closes, 2, returns), lambda close, i: close / closes[i] - 1
            ),
        )
        .where(array_min(daily_returns) < array_max(daily_returns))
        .withColumn("mean", _array_sum(daily_returns) / returns)
        .withColumn("moves", transform(daily_returns, lambda x: x - col("mean")))
        .withColumn("length", sqrt(_dot_product(daily_returns, daily_returns)))
        .select(
            "ticker",
            transform(daily_returns, lambda x: x / col("length")).alias("profile"),
        )
    )
    return checkpoint(profiles)


def compute_factor_loadings(profiles: DataFrame) -> DataFrame:
    """Compute each ticker's loading on the first principal component of the market's correlation matrix.

    The correlation matrix has one row per ticker, but shares its nonzero eigenvalues with the sessions'
    Gram matrix, which has one row per return regardless of market size. Tasks aggregate this smaller matrix.
    """
    cell_sums = (
        profiles.select("profile")
        .mapInArrow(_compute_partial_gram_matrix, "moments array<double>")
        .select(posexplode("moments").alias("cell", "value"))
        .groupBy("cell")
        .sum("value")
    )
    moments = np.array([value for _, value in sorted(cell_sums.collect())])
    loading = explained_share = lit(None).cast("double")
    if moments.size:
        moments = moments.reshape(math.isqrt(moments.size), -1)
        gram = moments[:-1, :-1]
        profile_sum = moments[-1, :-1]
        num_tickers = moments[-1, -1]
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        factor = (
            eigenvectors[:, -1]
            if profile_sum @ eigenvectors[:, -1] >= 0
            else -eigenvectors[:, -1]
        )
        loading = greatest(
            least(_dot_product(col("profile"), lit(factor.tolist())), lit(1.0)),
            lit(-1.0),
        )
        explained_share = lit(float(eigenvalues[-1] / num_tickers))
    return profiles.select(
        "ticker", loading.alias("loading"), explained_share.alias("explained_share")
    )


def find_correlated_pairs(
    profiles: DataFrame,
    threshold: float = CORRELATION_THRESHOLD,
    miss_rate: float = 0.01,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find pairs with correlation >= ``threshold`` using LSH. Each is missed with probability at most ``miss_rate``."""

    def emit_pairs(
        tickers: pa.Array, left: np.ndarray, right: np.ndarray, scores: np.ndarray
    ) -> pa.Table:
        return pa.table(
            {
                "one": tickers.take(left),
                "other": tickers.take(right),
                "score": np.minimum(scores, 1.0),
            }
        )

    search = Search.hashed(profiles.count(), threshold, miss_rate, block_size)
    return (
        search.run(profiles, emit_pairs, _PAIR_SCHEMA)
        .groupBy(
            least("one", "other").alias("ticker_a"),
            greatest("one", "other").alias("ticker_b"),
        )
        .agg(F.max("score").alias("correlation"))
    )


def comovement_groups(
    profiles: DataFrame,
    threshold: float = CORRELATION_THRESHOLD,
    risk: float = 0.0,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Group tickers into connected components, linking pairs with correlation >= ``threshold``.

    The result is exact by default. A tile is skipped only if it lies within a known component, and each
    tile emits at most one edge per ticker. In the worst case, n tickers cost n^2/2 dot products and
    n/``block_size`` copies of each profile. For millions of tickers, set a nonzero ``risk`` to use LSH
    instead; it bounds the probability of any difference from the exact result.
    """

    def emit_edges(
        tickers: pa.Array, left: np.ndarray, right: np.ndarray, _: np.ndarray
    ) -> pa.Table:
        return build_star_edges(tickers, left, right)

    num_tickers = profiles.count()
    if risk:
        # A spanning forest has fewer edges than there are tickers, so apply a union bound over those edges.
        search = Search.hashed(
            num_tickers, threshold, risk / max(num_tickers, 1), block_size
        )
    else:
        search = Search.exact(
            num_tickers,
            threshold,
            block_size,
            get_shuffle_partitions(profiles.sparkSession),
        )
    # Hashing cannot split a large cluster of near-duplicates, so connect them in a cheap initial pass.
    initial_roots = find_component_roots(
        search.glance(profiles, emit_edges, _LINK_SCHEMA)
    )
    edges = search.run(
        _with_group_ticker(profiles, initial_roots),
        emit_edges,
        _LINK_SCHEMA,
        group="group_ticker",
    ).union(initial_roots)

    members = checkpoint(
        _with_group_ticker(profiles.select("ticker"), find_component_roots(edges))
    )
    group_sizes = members.groupBy("group_ticker").agg(count("*").alias("group_size"))
    return salted_join(members, group_sizes, ["group_ticker"], ["ticker"]).select(
        "ticker", "group_ticker", "group_size"
    )


@dataclass(frozen=True)
class Search:
    """A similarity search that co-locates similar profiles using ``bands`` hashes of ``bits`` hyperplanes each.

    With ``bits=0`` there is a single bucket, and the search is exhaustive.
    """

    tickers: int
    threshold: float
    block_size: int
    bits: int = 0
    bands: int = 1

    @classmethod
    def exact(
        cls, num_tickers: int, threshold: float, block_size: int, tasks: int
    ) -> "Search":
        """Create an all-pairs search with blocks small enough to give each of the ``tasks`` a tile."""
        return cls(
            num_tickers,
            threshold,
            min(block_size, num_tickers // math.isqrt(2 * tasks) + 1),
        )

    @classmethod
    def hashed(
        cls, num_tickers: int, threshold: float, miss_rate: float, block_size: int
    ) -> "Search":
        """Create an LSH search with enough bands to keep the false negative rate at the threshold within ``miss_rate``."""
        if not (0 < miss_rate < 1 and 0 < threshold < 1):
            raise ValueError(
                "Hashing needs a threshold and a miss rate between 0 and 1"
            )
        bits = _choose_hash_bits(num_tickers, block_size)
        collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
        return cls(
            num_tickers,
            threshold,
            block_size,
            bits,
            math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)),
        )

    def run(
        self,
        profiles: DataFrame,
        emit: PairEmitter,
        schema: StructType,
        group: str = "ticker",
    ) -> DataFrame:
        """Call ``emit`` with each tile's matches. Matches within the same ``group`` may be omitted."""
        partner = explode(sequence(lit(0), col("partners") - 1))
        return self._matches(
            self._in_blocks(profiles, group).withColumn("partner", partner),
            emit,
            schema,
        )

    def glance(
        self, profiles: DataFrame, emit: PairEmitter, schema: StructType
    ) -> DataFrame:
        """Run a cheap, partial version of `run` that uses a few bands and compares each block only with itself."""
        bits = self.bits or _choose_hash_bits(self.tickers, self.block_size)
        blocks = replace(self, bits=bits, bands=_INITIAL_PASS_BANDS)._in_blocks(
            profiles, "ticker"
        )
        return self._matches(blocks.withColumn("partner", col("block")), emit, schema)

    def _matches(
        self, blocks: DataFrame, emit: PairEmitter, schema: StructType
    ) -> DataFrame:
        threshold = self.threshold

        def find_tile_matches(key: tuple, tile: pa.Table) -> pa.Table:
            _, low_block, high_block = key
            vectors = _to_matrix(tile["profile"].combine_chunks())
            row_indices, col_indices = (
                np.flatnonzero(pc.equal(tile["block"], block))
                for block in (low_block, high_block)
            )
            scores = vectors[row_indices] @ vectors[col_indices].T
            is_match = scores >= threshold
            left, right = np.nonzero(
                np.triu(is_match, 1) if low_block == high_block else is_match
            )
            return emit(
                tile["ticker"].combine_chunks(),
                row_indices[left],
                col_indices[right],
                scores[left, right],
            )

        return (
            blocks.withColumns(
                {"low": least("block", "partner"), "high": greatest("block", "partner")}
            )
            .select("bucket", "low", "high", "block", "ticker", "profile")
            .groupBy("bucket", "low", "high")
            .applyInArrow(find_tile_matches, schema)
        )

    def _in_blocks(self, profiles: DataFrame, group: str) -> DataFrame:
        """Assign each profile a ``bucket`` and ``block`` per band, to compare with the bucket's first ``partners`` blocks.

        If a bucket's largest group exceeds one block, it takes the last blocks and is compared only with other groups.
        """
        members = checkpoint(
            self._hashed(
                profiles.select("ticker", "profile", col(group).alias("group"))
            )
        )
        skewed_group = F.max(
            when(col("count") > self.block_size, struct("count", "group"))
        )
        group_counts = members.groupBy("bucket", "group").count()
        bucket_stats = group_counts.groupBy("bucket").agg(
            F.sum("count").alias("size"), skewed_group.alias("crowd")
        )

        in_skewed_group = col("group") == col("crowd.group")
        skewed_size = coalesce("crowd.count", lit(0))
        regular_blocks, skewed_blocks = (
            ceil(size / self.block_size)
            for size in (col("size") - skewed_size, skewed_size)
        )
        row_hash = xxhash64("ticker", "bucket")
        return (
            salted_join(
                members, bucket_stats.where(col("size") > 1), ["bucket"], ["ticker"]
            )
            .select(
                "ticker",
                "bucket",
                when(in_skewed_group, regular_blocks + pmod(row_hash, skewed_blocks))
                .otherwise(pmod(row_hash, regular_blocks))
                .alias("block"),
                when(in_skewed_group, regular_blocks)
                .otherwise(regular_blocks + skewed_blocks)
                .alias("partners"),
            )
            .where(col("partners") > 0)
            .join(profiles, "ticker")
        )

    def _hashed(self, profiles: DataFrame) -> DataFrame:
        bits, bands = self.bits, self.bands

        def assign_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                vectors = _to_matrix(batch["profile"])
                hyperplanes = np.random.default_rng(_SEED).standard_normal(
                    (bands, vectors.shape[1], bits)
                )
                for band in range(bands):
                    hash_codes = (vectors @ hyperplanes[band] > 0) @ (
                        1 << np.arange(bits)
                    )
                    yield batch.drop_columns("profile").append_column(
                        "bucket", pa.array(hash_codes + (band << bits))
                    )

        return profiles.mapInArrow(
            assign_buckets, "ticker string, group string, bucket bigint"
        )


def _choose_hash_bits(num_tickers: int, block_size: int) -> int:
    """Choose enough bits to limit the average bucket to a quarter of a block, since bucket sizes are uneven."""
    return max(_MIN_BITS, (4 * num_tickers // block_size).bit_length())


def _with_group_ticker(tickers: DataFrame, roots: DataFrame) -> DataFrame:
    joined = tickers.join(roots.withColumnRenamed("node", "ticker"), "ticker", "left")
    return joined.select(
        *tickers.columns, coalesce("root", "ticker").alias("group_ticker")
    )


def _get_latest_closes(raw: DataFrame, sessions: int) -> DataFrame:
    """Return the closes for the latest ``sessions`` dates that have priced bars.

    Initially reads only that many daily files. A file may have no priced bars, so the lookback doubles
    until enough dates are found or all files have been read.
    """
    file_dates = sorted(row.date for row in landed_dates(raw).collect()) or [date.max]
    lookback = sessions
    while True:
        recent = raw.where(file_date_between(file_dates[-lookback:][0], file_dates[-1]))
        closes = checkpoint(
            filter_priced_bars(daily_bars(recent)).select("ticker", "date", "close")
        )
        dates = get_latest_dates(closes, sessions)
        if len(dates) == sessions or lookback >= len(file_dates):
            return closes.where(col("date") >= date_literal(min(dates, default=None)))
        lookback *= 2


def _compute_partial_gram_matrix(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's Gram matrix. An appended column of ones puts the profile sum and count in the last row."""
    padded = (
        np.pad(_to_matrix(batch["profile"]), ((0, 0), (0, 1)), constant_values=1)
        for batch in filter(len, batches)
    )
    moments = sum(vectors.T @ vectors for vectors in padded)
    if np.ndim(moments):
        yield pa.record_batch({"moments": [moments.ravel()]})


def _to_matrix(profiles: pa.ListArray) -> np.ndarray:
    return profiles.flatten().to_numpy().reshape(len(profiles), -1)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _dot_product(left: Column, right: Column) -> Column:
    return _array_sum(zip_with(left, right, lambda a, b: a * b))
