"""Float vectors as vectors of integers, so that scores and distances are exact on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Larger components would overflow 64-bit sums of squares.
LARGEST = 1 << 27


def integer_vectors(vectors: DataFrame, scale: int, *columns: str) -> DataFrame:
    """``vec_id``, ``vector`` (``floor(scale * x)`` of each component of ``embedding``) and ``columns``.

    Left out are rows whose embedding is null or empty, or has a null, infinite or not-a-number
    component, or has another length than that of the smallest ``vec_id`` left. A
    component beyond ``LARGEST`` stops the job with an error that names the vector.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    kept = vectors.where((F.size("embedding") > 0) & finite)
    width = kept.agg(F.min_by(F.size("embedding"), F.struct(F.isnull("vec_id"), "vec_id", F.size("embedding")))).first()[0]
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    too_large = F.exists("embedding", lambda x: F.abs(x.cast("double") * scale) > LARGEST)
    message = F.concat(F.lit("component too large in vector "), F.coalesce(F.col("vec_id").cast("string"), F.lit("without id")))
    vector = F.when(too_large, F.raise_error(message)).otherwise(scaled).cast("array<int>")
    return kept.where(F.size("embedding") == F.lit(width)).select("vec_id", vector.alias("vector"), *columns)


def as_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The ``vector`` column as a matrix with a row per vector."""
    column = batch.column("vector")
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(batch.num_rows, -1)
