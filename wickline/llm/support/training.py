"""Holdout split and sampling of labelled training data for classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, pmod, xxhash64

from wickline.storage.scratch import materialize

MAX_TRAINING_ROWS = 50_000


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return whether a document is in the one-third holdout set used to evaluate classifiers."""
    return crc32(col(id_column).cast("string").cast("binary")) % 3 == 1


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Sample at most `max_rows` ids by hash and return a materialized table of doc_id, label and text.

    Null ids and labels other than 0 and 1 are ignored. Duplicate ids are resolved by taking the maximum label and text.
    """
    valid_labels = labels.select(
        col(id_column).alias("doc_id"), col(label_column).cast("int").alias("label")
    )
    valid_labels = valid_labels.filter(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sample_key = pmod(xxhash64("doc_id"), lit(1 << 53)) / (1 << 53)
    candidates = valid_labels.filter(
        sample_key < 2 * (max_rows + 100) / max(valid_labels.count(), 1)
    )
    sampled_ids = candidates.orderBy(sample_key, "doc_id").limit(max_rows)
    texts = docs.select(
        col(id_column).alias("doc_id"), col(text_column).cast("string").alias("text")
    )
    sample = (
        texts.join(broadcast(sampled_ids), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    return materialize(sample, "training-sample")
