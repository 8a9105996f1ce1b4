"""Embedding columns as matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from posttone.llm.tables import run_positions


def usable_rows(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vector: its rows' numbers and a matrix in double precision.

    Rows that are null, all zero, or hold a null or non-finite component are
    left out.
    """
    there = np.flatnonzero(np.asarray(column.is_valid()))
    column = column.take(pa.array(there))
    offsets = column.offsets.to_numpy().astype(np.int64)
    values = column.values.to_numpy(zero_copy_only=False).astype(np.float64)  # null: nan
    lengths = np.diff(offsets)
    for length in np.unique(lengths[lengths > 0]).tolist():
        own = np.flatnonzero(lengths == length)
        matrix = values[run_positions(offsets[own], lengths[own])].reshape(-1, length)
        good = np.isfinite(matrix).all(axis=1) & (matrix != 0).any(axis=1)
        if good.any():
            yield there[own[good]], matrix[good]


def stored_type(df: DataFrame, column: str) -> str:
    """The numpy type that holds the column's components exactly."""
    return "<f4" if df.schema[column].dataType.elementType.simpleString() == "float" else "<f8"
