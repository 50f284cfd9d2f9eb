"""Shared handling of embedding columns (arrays of numbers)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """True for vectors that have a direction: not null, all components finite, not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(F.exists(vector, lambda x: x != 0) & ~bad, F.lit(False))


def by_width(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """(rows, matrix) for each vector length that occurs in a list column."""
    widths = column.value_lengths().to_numpy()
    return [(rows := np.flatnonzero(widths == width),
             column.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), width))
            for width in np.unique(widths).tolist()]
