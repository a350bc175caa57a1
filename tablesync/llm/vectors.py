"""Vectors in Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for vectors with finite components that are not all zero; false for null."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~broken & F.exists(vector, lambda x: x != 0), F.lit(False))


def finite(vector: Column) -> Column:
    """True for vectors without null, infinite or undefined components; false for null."""
    return F.coalesce(~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(False))


def with_vectors(table: DataFrame, id_column: str, vector_column: str, *keep: str) -> DataFrame:
    """``(vec_id, vector, ...)`` of the usable vectors, in double precision."""
    vector = F.col(vector_column).cast("array<double>")
    return table.where(usable(vector)).select(F.col(id_column).cast("bigint").alias("vec_id"), vector.alias("vector"), *keep)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column of equal lengths as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
