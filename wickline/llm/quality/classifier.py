"""Train the quality model on a bounded sample and score a corpus in a single pass without a shuffle."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wickline.llm.quality.additive import AdditiveModel, BoostingParams, fit
from wickline.llm.quality.features import FEATURES, extract_text_features
from wickline.llm.support.arrays import flatten_list_array
from wickline.llm.support.tasks import map_texts
from wickline.llm.support.training import MAX_TRAINING_ROWS, sample_labelled_docs
from wickline.storage.scratch import scratch_scope


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_training_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> AdditiveModel:
    """Fit the model to at most `max_training_rows` labelled documents, collecting features but no text to the driver.

    With no labelled documents, the model always predicts 0.5. With a single class, it predicts the smoothed label mean.
    """
    with scratch_scope():
        sample = sample_labelled_docs(
            docs, labels, label_column, max_training_rows, id_column, text_column
        )
        features = map_texts(
            sample,
            "text",
            [col("doc_id"), col("label")],
            _extract_features,
            "features array<double>",
        )
        examples = features.toArrow().sort_by("doc_id")
    feature_matrix = flatten_list_array(examples["features"])[0].reshape(
        -1, len(FEATURES)
    )
    return fit(feature_matrix, examples["label"].to_numpy(), params)


def score_quality(
    docs: DataFrame,
    model: AdditiveModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id` and `score`, the predicted probability of good quality, for each row.

    The score depends only on the full text, so identical texts get identical scores. Null text is scored as an empty
    string. Null ids and duplicate rows are preserved, and empty input produces empty output.
    """
    passthrough_columns = [col(id_column).alias("doc_id")]
    return map_texts(
        docs,
        text_column,
        passthrough_columns,
        partial(_score_texts, model),
        "score double",
    )


def _extract_features(texts: list[str]) -> dict:
    return {"features": list(extract_text_features(texts))}


def _score_texts(model: AdditiveModel, texts: list[str]) -> dict:
    return {"score": model.probabilities(extract_text_features(texts))}
