"""Vectors of whole numbers, made from embeddings so that sums and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Entries beyond this are taken for it, so that they fit a long.
MOST = 2.0**61


def whole_entries(vector: Column, scale: int) -> Column:
    """A vector's entries times ``scale``, rounded down to whole numbers; null if one is null or not finite."""
    values = vector.cast("array<double>")
    usable = (F.size(values) > 0) & F.forall(values, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(usable, F.transform(values, lambda c: F.floor(F.greatest(F.least(c * scale, F.lit(MOST)), F.lit(-MOST)))))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
