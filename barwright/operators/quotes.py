"""Convert the vendor's three response formats (frames, flat and wide) into long-format bars."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    arrays_zip,
    broadcast,
    col,
    count_if,
    explode,
    inline,
    lag,
    lit,
    posexplode,
    posexplode_outer,
    struct,
)

from barwright.filesystem import empty_dataframe
from barwright.functions.numbers import nan_to_null, whole_shares
from barwright.functions.symbols import (
    is_non_empty,
    plain_ticker,
    symbol_ticker,
    vendor_symbol,
)
from barwright.operators.skew import (
    find_skewed_keys,
    rolling,
    salted_join,
    split_skewed_rows,
)
from barwright.sources.schemas import (
    BAR_VALUES,
    BIGINT,
    DATE,
    QUOTE_FIELDS,
    STRING,
    schema_of,
)
from barwright.workspace import checkpoint

PRICE_FIELDS = ("open", "high", "low", "close")
BAR_FIELDS = (*PRICE_FIELDS, "volume")

# Orders quotes from oldest to latest: by frame, then by position within the frame.
QUOTE_ORDER = ("frame_id", "place")

_ENTRY_KEY = ["download_id", "ticker"]


def is_single_ticker_request() -> Column:
    """Check whether a download requested exactly one ticker, in which case the response uses the flat format."""
    return array_size("tickers") == 1


def explode_requested_entries(downloads: DataFrame) -> DataFrame:
    """Explode each request into its non-null entries with a 1-based ``position``, keeping duplicates."""
    return (
        downloads.select(
            "download_id",
            "requested_at",
            is_single_ticker_request().alias("is_single"),
            posexplode("tickers").alias("position", "ticker"),
        )
        .where(col("ticker").isNotNull())
        .withColumn("position", col("position") + 1)
    )


def get_requested_tickers(downloads: DataFrame) -> DataFrame:
    """Return each download's distinct, non-empty tickers."""
    entries = downloads.select(
        "download_id",
        "requested_at",
        explode(array_distinct("tickers")).alias("ticker"),
    )
    return entries.where(is_non_empty(col("ticker")))


def normalize_vendor_rows(responses: DataFrame) -> DataFrame:
    """Replace NaN with null in vendor rows, and add a ``date`` and, if they have a volume, an integer ``vol``."""
    columns = {
        name: nan_to_null(col(name))
        for name in QUOTE_FIELDS
        if name in responses.columns
    }
    if "volume" in columns:
        columns["vol"] = whole_shares(col("volume"))
    return responses.withColumns({**columns, "date": col("quoted_at").cast("date")})


def explode_frame_quotes(
    frames: DataFrame, fields: Sequence[str] = BAR_FIELDS
) -> DataFrame:
    """Explode frames into one row per quote. ``ticker`` is null if the symbol lacks the exchange suffix.

    Only ``fields`` are read. They are selected explicitly because Spark would not prune the exploded array's schema.
    """
    frame_columns = [name for name in frames.columns if name != "quotes"]
    pruned_quotes = arrays_zip(
        *(col(f"quotes.{name}").alias(name) for name in ("symbol", *fields))
    )
    quotes = (
        frames.select(
            *frame_columns, posexplode_outer(pruned_quotes).alias("place", "quote")
        )
        .where(col("place").isNotNull())
        .select(*frame_columns, "place", "quote.*")
    )
    return normalize_vendor_rows(quotes).withColumn(
        "ticker", symbol_ticker(col("symbol"))
    )


def get_valid_quotes(
    frames: DataFrame, fields: Sequence[str] = BAR_FIELDS
) -> DataFrame:
    """Return the quotes that have the close and ticker required to build a bar."""
    return explode_frame_quotes(frames, fields).where(
        col("close").isNotNull() & is_non_empty(col("ticker"))
    )


def deduplicate_keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Keep the last row per key, sorted by ``order_by`` with nulls first. Exact duplicates collapse to one row."""
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*order_by, *value_columns)).alias("last"))
        .select(*keys, "last.*")
    )


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest quote per ticker and date, as a bar with its ``frame_id``."""
    return deduplicate_keep_last(
        quotes, ["date", "ticker"], QUOTE_ORDER, list(BAR_VALUES)
    ).select("date", "ticker", *BAR_VALUES, "frame_id")


def get_ticker_quotes(frames: DataFrame) -> DataFrame:
    """Return the quotes that have a ticker, including duplicates, with only the columns needed for bars and audits."""
    quotes = explode_frame_quotes(frames).where(col("ticker").isNotNull())
    return quotes.select(*_ENTRY_KEY, "date", *QUOTE_ORDER, *BAR_VALUES)


def deduplicate_frame_quotes(quotes: DataFrame) -> DataFrame:
    """Deduplicate the output of `get_ticker_quotes`, keeping the last quote with a close per frame and ticker."""
    # This key order lets the join with the entries reuse the aggregation's sort.
    keys = [*_ENTRY_KEY, "frame_id", "date"]
    quotes_with_close = quotes.where(col("close").isNotNull())
    return deduplicate_keep_last(
        quotes_with_close, keys, ["place"], list(BAR_VALUES)
    ).select(*keys, *BAR_VALUES)


def join_entries_with_quotes(entries: DataFrame, quotes: DataFrame) -> DataFrame:
    """Join entries from `explode_requested_entries` to their quotes, applying `deduplicate_frame_quotes` first.

    A single shuffle by download and ticker serves both the deduplication and the join. Only skewed keys that
    are too large for one task are deduplicated in a separate shuffle and then joined with salting.
    """

    def deduplicate_and_join(df: DataFrame) -> DataFrame:
        return deduplicate_frame_quotes(df.repartition(*_ENTRY_KEY)).join(
            entries, _ENTRY_KEY
        )

    skewed_keys = find_skewed_keys(quotes, _ENTRY_KEY)
    if not skewed_keys:
        return deduplicate_and_join(quotes)
    skewed_quotes, unskewed_quotes = split_skewed_rows(quotes, skewed_keys, _ENTRY_KEY)
    skewed_entries, _ = split_skewed_rows(entries, skewed_keys, _ENTRY_KEY)
    salted = salted_join(
        deduplicate_frame_quotes(skewed_quotes),
        skewed_entries,
        _ENTRY_KEY,
        ["frame_id"],
        shaped_like=skewed_quotes,
    )
    return deduplicate_and_join(unskewed_quotes).unionByName(salted)


def build_download_bars(
    downloads: DataFrame, quotes: DataFrame, flat_quotes: DataFrame
) -> DataFrame:
    """Build one bar per requested entry and response with a close, from `get_ticker_quotes` and the flat responses.

    These are exactly the entries that the audit marks ``ok``; the others have no response with a close.
    """
    entries = explode_requested_entries(downloads)
    columns = ["download_id", "position", "date", "ticker", *PRICE_FIELDS, "vol"]
    has_close = col("close").isNotNull()
    frame_bars = join_entries_with_quotes(entries.where(~col("is_single")), quotes)
    flat_bars = salted_join(
        normalize_vendor_rows(flat_quotes).where(has_close),
        entries.where("is_single"),
        ["download_id"],
        ["quoted_at", *BAR_VALUES],
    )
    return frame_bars.select(*columns).unionByName(flat_bars.select(*columns))


def get_last_run_bars(downloads: DataFrame, frames: DataFrame) -> DataFrame:
    """Return the bars left after each daily run of downloads, in order, overwrites the dates it covers.

    Only the last run to cover a date affects its bars, so the runs do not need to be replayed.
    """
    runs = downloads.select(
        "download_id", col("requested_at").cast("date").alias("run_day")
    )
    quotes = get_valid_quotes(salted_join(frames, runs, ["download_id"], ["frame_id"]))
    candidates = deduplicate_keep_last(
        quotes, ["date", "ticker"], ["run_day", *QUOTE_ORDER], list(BAR_VALUES)
    )
    # Small enough to broadcast: one row per date.
    last_runs = broadcast(quotes.groupBy("date").agg(F.max("run_day").alias("run_day")))
    return candidates.join(last_runs, ["date", "run_day"], "left_semi").select(
        "date", "ticker", *BAR_VALUES
    )


def parse_wide_columns(wide_df: DataFrame) -> dict[str, dict[str, str]]:
    """Parse a wide table's ``<ticker>_<field>`` column names into ``{ticker: {field: column}}``."""
    columns = defaultdict(dict)
    for name in wide_df.columns:
        if name not in ("poll_id", "quoted_at"):
            ticker, _, field = name.partition("_")
            columns[ticker.upper()][field.lower()] = name
    return dict(columns)


def wide_to_long(wide_df: DataFrame) -> DataFrame:
    """Unpivot a wide table into one bar per row and ticker with a close. This is a projection and needs no shuffle."""

    def get_numeric_column(fields: dict[str, str], field: str) -> Column:
        if field not in fields:
            return lit(None).cast("double")
        return nan_to_null(
            col("`" + fields[field].replace("`", "``") + "`").cast("double")
        )

    bars = [
        struct(
            lit(ticker).alias("ticker"),
            *(get_numeric_column(fields, price).alias(price) for price in PRICE_FIELDS),
            whole_shares(get_numeric_column(fields, "volume")).alias("vol"),
        )
        for ticker, fields in parse_wide_columns(wide_df).items()
        if "close" in fields
    ]
    if not bars:
        value_types = {name: BAR_VALUES[name] for name in (*PRICE_FIELDS, "vol")}
        return empty_dataframe(
            wide_df.sparkSession,
            schema_of(poll_id=BIGINT, date=DATE, ticker=STRING, **value_types),
        )
    long_df = wide_df.select(
        "poll_id", col("quoted_at").cast("date").alias("date"), inline(array(*bars))
    )
    return long_df.where(col("close").isNotNull())


def find_quote_revisions(frames: DataFrame) -> DataFrame:
    """Find quotes whose close or volume differs from the vendor's previous quote for the same ticker and date."""
    fields = ["close", "volume"]
    quotes = deduplicate_keep_last(
        get_valid_quotes(frames, fields),
        ["ticker", "date", "frame_id", "download_id"],
        ["place"],
        fields,
    )

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "old_close": lag("close").over(window),
            "old_volume": lag("volume").over(window),
        }

    is_unchanged = col("close").eqNullSafe(col("old_close")) & col("volume").eqNullSafe(
        col("old_volume")
    )
    return (
        rolling(
            checkpoint(quotes), ["ticker", "date"], ["frame_id"], 1, build_lag_columns
        )
        .where(col("old_close").isNotNull() & ~is_unchanged)
        .withColumnsRenamed({"close": "new_close", "volume": "new_volume"})
        .select(
            "ticker",
            "date",
            "frame_id",
            "download_id",
            "old_close",
            "new_close",
            "old_volume",
            "new_volume",
        )
    )


def build_adjusted_bars(downloads: DataFrame, flat_quotes: DataFrame) -> DataFrame:
    """Build dividend- and split-adjusted bars from each ticker's latest valid single-ticker download.

    Every new dividend changes all earlier adjustment factors, so two downloads must never be mixed.
    """
    valid_quotes = normalize_vendor_rows(flat_quotes).where(
        (col("close") > 0) & (col("adj_close") > 0)
    )
    latest_downloads = (
        get_requested_tickers(downloads.where(is_single_ticker_request()))
        .join(valid_quotes.select("download_id").distinct(), "download_id")
        .groupBy("ticker")
        .agg(F.max("download_id").alias("download_id"))
    )
    order_by = ["quoted_at", "volume", "close", "adj_close", "high", "low", "open"]
    adjustment_factor = col("adj_close") / col("close")
    return (
        deduplicate_keep_last(valid_quotes, ["download_id", "date"], order_by, [])
        .join(latest_downloads, "download_id")
        .select(
            "ticker",
            "date",
            "download_id",
            adjustment_factor.alias("factor"),
            *(
                (col(price) * adjustment_factor).alias(f"adj_{price}")
                for price in ("open", "high", "low")
            ),
            "adj_close",
        )
    )


def count_ticker_variants(
    downloads: DataFrame, frames: DataFrame, raw: DataFrame
) -> DataFrame:
    """Count occurrences of each ticker spelling per source, along with its plain ticker and vendor symbol."""
    symbols = frames.select(
        "frame_id", col("quotes.symbol").alias("symbols")
    ).distinct()
    occurrences = (
        downloads.select(
            explode("tickers").alias("spelling"), lit("requested").alias("source")
        )
        .union(symbols.select(explode("symbols"), lit("quoted")))
        .union(raw.select("ticker", lit("landed")))
        .where(col("spelling").isNotNull())
    )
    sources = ("requested", "quoted", "landed")
    ticker = plain_ticker(col("spelling"))
    return (
        occurrences.groupBy("spelling")
        .agg(*(count_if(col("source") == source).alias(source) for source in sources))
        .select(
            "spelling",
            ticker.alias("ticker"),
            vendor_symbol(ticker).alias("vendor_symbol"),
            *sources,
        )
    )
