"""Embeddings as whole numbers, so that scores and distances are exact and ties mean equality."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Components are held within this many times one, which keeps results within 64 bits up to 2,048 components.
FURTHEST = 2.0**25


def whole(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null where the vector or a component is null, or one is not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    held = F.transform(vector, lambda x: F.floor(
        F.greatest(F.least(x.cast("double") * scale, F.lit(FURTHEST)), F.lit(-FURTHEST))).cast("int"))
    return F.when(finite, held)


def matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """One row for each vector, cut or filled with zeros to ``width`` components, or to the most that one has."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = np.diff(vectors.offsets.to_numpy())
    longest = int(lengths.max(initial=0))
    rows = np.zeros((len(vectors), longest), np.int64)
    rows[np.arange(longest) < lengths[:, None]] = vectors.flatten().to_numpy()
    width = longest if width is None else width
    return np.pad(rows, ((0, 0), (0, max(0, width - longest))))[:, :width]


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of ``a`` and ``b``, in the fastest type that holds every sum."""
    most = np.prod([np.sqrt((x.astype(float) ** 2).sum(axis=1)).max(initial=0) for x in (a, b)])
    kind = np.float32 if most < 2**23 else np.float64 if most < 2**52 else np.int64
    return a.astype(kind) @ b.astype(kind).T
