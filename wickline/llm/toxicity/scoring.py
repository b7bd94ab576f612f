"""Score document toxicity from matched clauses, in a single pass without a shuffle."""

from functools import partial
from math import expm1

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from wickline.llm.support.bloom import bloom_anti_join
from wickline.llm.support.tasks import map_texts
from wickline.llm.toxicity.lexicon import SEED_LEXICON, Lexicon
from wickline.storage.scratch import materialize

TOXIC_FROM = 0.7

_ATTACK_STRUCT = (
    "struct<start: bigint, end: bigint, kind: string, word: string, severity: double>"
)
_SCHEMA = f"score double, attacks array<{_ATTACK_STRUCT}>"


def score_toxicity(
    docs: DataFrame,
    lexicon: Lexicon = SEED_LEXICON,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return doc_id, a toxicity `score` from 0 to 1, and the detected `attacks` with their clause spans for each row.

    An attack's severity is its word's severity times the grammar's weight for its clause, and the score is
    1 - exp(-sum of severities). The score depends only on the text, which is never truncated. Null and empty texts
    score 0. Null ids are preserved, duplicate rows are scored separately, and empty input yields an empty result.
    """
    return map_texts(
        docs,
        text_column,
        [col(id_column).alias("doc_id")],
        partial(_score_clauses, lexicon),
        _SCHEMA,
    )


def drop_toxic(
    docs: DataFrame,
    lexicon: Lexicon = SEED_LEXICON,
    threshold: float = TOXIC_FROM,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of `docs` with a toxicity score below `threshold`, preserving all columns."""
    keys = [col(id_column), xxhash64(text_column)]
    passthrough = [keys[0].alias("doc_id"), keys[1].alias("text_hash")]
    scores = map_texts(
        docs, text_column, passthrough, partial(_score_clauses, lexicon), "score double"
    )
    return bloom_anti_join(
        docs,
        keys,
        materialize(scores.filter(col("score") >= threshold).drop("score"), "toxic"),
    )


def _score_clauses(lexicon: Lexicon, texts: list[str]) -> dict:
    attacks = [
        [
            (*fields, weight * lexicon.severities.get(entry, 0.0))
            for *fields, weight, entry in lexicon.attacks(text)
        ]
        for text in texts
    ]
    return {
        "score": [
            abs(expm1(-sum(severity for *_, severity in matches)))
            for matches in attacks
        ],
        "attacks": attacks,
    }
