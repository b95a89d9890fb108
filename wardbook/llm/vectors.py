"""Embedding vectors as whole numbers, so that sums and products of them are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Larger entries count as this, so that no later sum leaves its range.
LARGEST = 1 << 26


def fixed_point(vector: Column, scale: int) -> Column:
    """Each entry times ``scale``, rounded down.

    The result is null if the vector is null or empty, or if an entry is null or not finite.
    """
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    rounded = F.transform(vector, lambda c: F.floor(F.greatest(F.least(c.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))))
    return F.when(finite & (F.size(vector) > 0), rounded)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of an array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy()
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0), np.int64)
