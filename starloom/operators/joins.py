"""Join helpers: broadcast a side only behind a check of its size."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest side broadcast to every executor, estimated from its row count and
# the declared width of its columns.
BROADCAST_BYTES = 64 * 1024 * 1024


def _type_width(t: T.DataType) -> int:
    """Estimated bytes of one value, after Spark's default size per type."""
    if isinstance(t, T.StructType):
        return sum(_type_width(f.dataType) for f in t.fields)
    if isinstance(t, T.DecimalType):
        return 8 if t.precision <= 18 else 16
    if isinstance(t, T.StringType):
        return 20
    if isinstance(t, T.BinaryType):
        return 100
    if isinstance(t, (T.IntegerType, T.DateType, T.FloatType)):
        return 4
    if isinstance(t, (T.BooleanType, T.ByteType)):
        return 1
    return 8


def row_width(df: DataFrame) -> int:
    """Estimated bytes per row from the column types, plus a row header."""
    return sum(_type_width(f.dataType) for f in df.schema.fields) + 8


def fits_broadcast(df: DataFrame, rows: int, max_bytes: int = BROADCAST_BYTES) -> bool:
    return rows * row_width(df) <= max_bytes


def sized_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES,
                    rows: int | None = None) -> DataFrame:
    """Broadcast a side only when its counted size fits in ``max_bytes``.

    Beyond that the join stays a shuffle join, where adaptive execution
    splits skewed partitions.
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if fits_broadcast(df, n, max_bytes) else df


def counted(frames: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of several small frames, counted by concurrent jobs."""
    with ThreadPoolExecutor(max_workers=max(1, len(frames))) as pool:
        futures = {k: pool.submit(df.count) for k, df in frames.items()}
        return {k: f.result() for k, f in futures.items()}
