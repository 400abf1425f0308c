"""Arrow helpers for vector columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def matrix(table: pa.Table, column: str, dtype: type) -> np.ndarray:
    """A column of equally long lists as a two-dimensional array."""
    values = table[column].combine_chunks()
    if isinstance(values, pa.ChunkedArray):
        values = pa.concat_arrays(values.chunks)
    return values.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(values), -1)


def is_finite(vector: Column) -> Column:
    """Whether a vector exists, is not empty and holds neither null, NaN nor infinity."""
    bad = F.exists(vector, lambda x: F.coalesce(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(True)))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))
