"""DataFrame helpers shared by several operators."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barwright.llm.texts import slices
from barwright.workspace import checkpoint

MAX_BROADCAST_BYTES = 32 << 20


def quoted(name: str) -> Column:
    """Return a backtick-quoted column reference, so dots in the name are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def pack_other_columns(df: DataFrame, *exclude_cols: str) -> Column:
    """Pack all columns except ``exclude_cols`` into a ``row`` struct to avoid name collisions."""
    return struct(*map(quoted, df.drop(*exclude_cols).columns)).alias("row")


def add_columns(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Sequence],
    added_schema: str,
    input_cols: Sequence[Column | str] = ("text",),
    drop: Sequence[str] = (),
    cut: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]] = slices,
) -> DataFrame:
    """Add the columns in ``added_schema`` (DDL) by applying ``compute`` to small Arrow batches of ``input_cols``."""
    added_fields = StructType.fromDDL(added_schema)
    input_df = df.select(
        pack_other_columns(df, *added_fields.names, *drop), *input_cols
    )
    output_schema = StructType([input_df.schema["row"], *added_fields])
    arrow_schema = to_arrow_schema(added_fields)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in cut(batch):
                yield pa.record_batch(
                    list(compute(chunk)), schema=arrow_schema
                ).add_column(0, "row", chunk["row"])

    return input_df.mapInArrow(process_batches, output_schema).select(
        "row.*", *added_fields.names
    )


def materialize_with_size(df: DataFrame, row_bytes: Column) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and return it with its total size in bytes, so callers can decide whether to broadcast it."""
    df = checkpoint(df)
    return df, df.agg(F.sum(row_bytes)).first()[0] or 0
