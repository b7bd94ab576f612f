"""Document quality scoring with a generalised additive model backed by lookup tables."""

from wickline.llm.quality.classifier import score_quality, train_quality_model

__all__ = ["score_quality", "train_quality_model"]
