"""Toxicity scoring for insults and threats, based on a weighted finite-state clause grammar."""

from wickline.llm.toxicity.scoring import TOXIC_FROM, drop_toxic, score_toxicity
from wickline.llm.toxicity.training import learn_lexicon

__all__ = ["TOXIC_FROM", "drop_toxic", "learn_lexicon", "score_toxicity"]
