"""Embedding vectors as exact integers, and tables stored between the rounds of a fit."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Squared distances of 64 such components stay below 2 ** 53, so floating-point sums of them are exact.
LARGEST = 1 << 22


def integers(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component; the job stops at one beyond LARGEST, whose distances would be rounded."""
    def one(x: Column) -> Column:
        scaled = F.floor(x.cast("double") * scale)
        return F.when(F.abs(scaled) <= LARGEST, scaled).otherwise(
            F.raise_error(F.lit(f"a scaled component is beyond {LARGEST}"))).cast("int")
    return F.transform(vector, one)


def integer_vectors(rows: DataFrame, scale: int, size: int, vector_col: str = "embedding") -> DataFrame:
    """rows with vector_col as integers, without rows whose vector is null, of another size, or has a null, NaN or infinity."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where((F.size(vector_col) == size) & finite).withColumn(vector_col, integers(F.col(vector_col), scale))


def matrix(lists: pa.Array, size: int) -> np.ndarray:
    """A column of lists of equal size as a matrix of doubles."""
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def stored(df: DataFrame, path: str) -> DataFrame:
    """df written to a new folder and read back, so that a lost executor never repeats earlier rounds."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
