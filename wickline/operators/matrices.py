"""Helpers for the operators that multiply matrices inside Spark tasks."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def align_to_calendar(
    series: pa.Table | pa.RecordBatch, calendar: np.ndarray, fill_value: float
) -> np.ndarray:
    """Convert the list columns `days` and `values` to a series-by-days matrix aligned to the sorted `calendar`."""
    matrix = np.full((series.num_rows, len(calendar)), fill_value)
    rows = np.repeat(
        np.arange(series.num_rows), pc.list_value_length(series["days"]).to_numpy()
    )
    columns = np.searchsorted(calendar, pc.list_flatten(series["days"]).to_numpy())
    matrix[rows, columns] = pc.list_flatten(series["values"]).to_numpy()
    return matrix


register_pickle_by_value(__name__)
