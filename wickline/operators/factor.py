"""Compute the leading singular vector of a days-by-series matrix A, where only the number of days is bounded.

Each pass over the series multiplies a block of day vectors by A @ A.T. The best approximation in the span of all
blocks so far converges in a few passes (block Krylov iteration; Musco and Musco, NeurIPS 2015). Only these blocks
are collected to the driver, never per-series rows or a days-by-days matrix.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, lit

from wickline.operators.matrices import align_to_calendar, register_pickle_by_value

BLOCK_VECTORS = 24
TOLERANCE = 1e-11
_SERIES_PER_PRODUCT = 1024


def compute_leading_factor(series: DataFrame, id_col: str) -> DataFrame:
    """Return each series' `loading` in the leading singular vector and its `explained_share` of the sum of squares.

    `series` has the column `id_col` and the arrays `days` and `values`; missing days count as 0. It is read once per
    pass. The loadings have unit norm and a positive sum. `explained_share` is the same on every row.
    """
    daily_stats = (
        series.select(inline(arrays_zip("days", "values")))
        .groupBy("days")
        .agg(
            F.sum("values").alias("total"),
            F.sum(col("values") * col("values")).alias("squares"),
        )
        .toArrow()
        .sort_by("days")
    )
    calendar, totals, sum_squares = (
        daily_stats[column].to_numpy() for column in ("days", "total", "squares")
    )
    if not sum_squares.any():
        return series.select(
            id_col,
            *[
                lit(None).cast("double").alias(c)
                for c in ("loading", "explained_share")
            ],
        )

    eigenvalue, factor = _compute_leading_eigenpair(series, calendar, totals)
    weights = factor / np.copysign(np.sqrt(eigenvalue), factor @ totals)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _split_batches(batches):
            yield pa.record_batch(
                {
                    id_col: chunk[id_col],
                    "loading": align_to_calendar(chunk, calendar, 0.0) @ weights,
                }
            )

    loadings = series.select(id_col, "days", "values").mapInArrow(
        project, f"{id_col} string, loading double"
    )
    return loadings.withColumn(
        "explained_share", lit(float(eigenvalue / sum_squares.sum()))
    )


def _compute_leading_eigenpair(
    series: DataFrame, calendar: np.ndarray, initial_guess: np.ndarray
) -> tuple[float, np.ndarray]:
    basis = gram_products = np.empty((len(calendar), 0))
    random_vectors = np.random.default_rng(0).standard_normal(
        (len(calendar), BLOCK_VECTORS - 1)
    )
    block = np.column_stack([initial_guess, random_vectors])
    while True:
        block = np.linalg.qr(np.hstack([basis, block])).Q[:, basis.shape[1] :]
        basis = np.hstack([basis, block])
        block = _multiply_by_gram(series, calendar, block)
        gram_products = np.hstack([gram_products, block])
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ gram_products)
        eigenvalue = eigenvalues[-1]
        ritz_vector = basis @ eigenvectors[:, -1]
        residual_norm = np.linalg.norm(
            gram_products @ eigenvectors[:, -1] - eigenvalue * ritz_vector
        )
        if residual_norm <= TOLERANCE * eigenvalue or basis.shape[1] == len(calendar):
            return eigenvalue, ritz_vector


def _multiply_by_gram(
    series: DataFrame, calendar: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Compute A @ A.T @ block. Each task sums over its own series, and a shuffle combines the partial sums."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = np.zeros(block.shape)
        for chunk in _split_batches(batches):
            matrix = align_to_calendar(chunk, calendar, 0.0)
            product += matrix.T @ (matrix @ block)
        yield pa.record_batch(
            {"cell": np.arange(product.size), "value": product.ravel()}
        )

    partial_sums = series.select("days", "values").mapInArrow(
        multiply, "cell bigint, value double"
    )
    entries = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return entries["value"].to_numpy().reshape(block.shape)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _SERIES_PER_PRODUCT):
            yield batch.slice(offset, _SERIES_PER_PRODUCT)


register_pickle_by_value(__name__)
