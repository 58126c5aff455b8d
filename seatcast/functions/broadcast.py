"""Broadcast only tables whose size has been checked.

Lookup tables (transport codes, rider types, stops, holidays, weather
intervals, dictionaries, segment tables) are small in practice, but a
broadcast of a table that grew unexpectedly would exhaust driver and
executor memory.  ``sized_broadcast`` bounds the table's size before
broadcasting it: the row bound is the byte budget divided by the row width
estimated from the schema, and at most that many rows plus one are counted
(a cheap bounded job).  Above the bound the plain frame is returned, and
Spark shuffles both sides with adaptive skew handling instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Byte budget for one broadcast table.
DEFAULT_MAX_BROADCAST_BYTES = 64 << 20
# Widths assumed when estimating row size: strings, nested values, the rest.
STRING_BYTES = 32
NESTED_BYTES = 64
FIXED_BYTES = 8


def estimated_row_bytes(schema: T.StructType) -> int:
    """Rough bytes per row in a broadcast hash relation."""
    width = 16
    for f in schema.fields:
        t = f.dataType
        if isinstance(t, (T.StringType, T.BinaryType)):
            width += STRING_BYTES
        elif isinstance(t, (T.ArrayType, T.MapType, T.StructType)):
            width += NESTED_BYTES
        else:
            width += 2 * FIXED_BYTES if isinstance(t, T.DecimalType) else FIXED_BYTES
    return width


def broadcast_row_bound(df: DataFrame, max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> int:
    return max(1, max_bytes // estimated_row_bytes(df.schema))


def fits_broadcast(df: DataFrame, max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> bool:
    """True when ``df`` is within the byte budget."""
    bound = broadcast_row_bound(df, max_bytes)
    return df.limit(bound + 1).count() <= bound


def sized_broadcast(df: DataFrame, max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when it fits the byte budget, else ``df`` unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df
