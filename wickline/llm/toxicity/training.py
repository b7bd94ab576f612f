"""Learn insult words and their severities from document-level labels.

Spark counts words by label to select candidates associated with toxic documents, then runs the grammar with them.
Severities are fitted with the same formula used for scoring, so a word that merely co-occurs with insults gets none.

Any labelled sample misses rare insults, so two steps improve recall. To cover inflections, a stem whose forms are
associated with toxic documents also becomes a candidate and matches forms that have no entry. And because insults tend
to co-occur, words that nearly always appear with known insults in the full corpus are added before a final refit.
"""

from collections import Counter, defaultdict
from functools import partial
from math import log
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    sequence,
    sqrt,
    try_divide,
)

from wickline.llm.support.tasks import SOURCE_ROW, map_texts
from wickline.llm.support.training import MAX_TRAINING_ROWS, sample_labelled_docs
from wickline.llm.toxicity.grammar import INSULTING
from wickline.llm.toxicity.lexicon import (
    SUFFIX_WILDCARD,
    MAX_SUFFIX_CHARS,
    SEED_LEXICON,
    SEED_SEVERITY,
    WORD_CLASSES,
    Lexicon,
    iter_stems,
    tokens_of,
)
from wickline.storage.scratch import materialize, scratch_scope

MAX_NEW_WORDS = 5000

_MIN_TOXIC_DOCUMENTS = 2
_MIN_STEM_CHARS = 3
_MIN_SEVERITY = 0.1
_SURE_SEVERITY = 1.0
_MAX_SEVERITY = 4.0

# Stems and co-occurring words are tested across the whole vocabulary, so multiple testing requires strict thresholds.
_MIN_SHARE, _MAX_CHANCE = 0.6, 1e-5

# Strength of a word's prior severity, as an equivalent number of full-weight occurrences.
_PRIOR_PSEUDOCOUNT = 0.3
_ITERATIONS = 300


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_new_words: int = MAX_NEW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Lexicon:
    """Extend the seed lexicon and fit it to a sample of at most `max_training_rows` labelled documents.

    The sample contributes at most `max_new_words` words and at most as many stems. Words that co-occur significantly
    with insults across all of `docs` are also added, with no limit on their number.

    Only one weight per entry and toxic sample document is collected to the driver. If the sample does not contain both
    classes, there is nothing to learn and the seed lexicon is returned.
    """
    with scratch_scope():
        sample = sample_labelled_docs(
            docs, labels, label_column, max_training_rows, id_column, text_column
        )
        label_counts = dict(sample.groupBy("label").count().collect())
        if len(label_counts) < 2:
            return SEED_LEXICON
        toxic_rate = label_counts[1] / (label_counts[0] + label_counts[1])
        priors = _select_candidate_words(sample, toxic_rate, max_new_words) | dict(
            SEED_LEXICON.severities
        )
        cooccurring_words = _find_cooccurring_words(
            docs, text_column, _fit_lexicon(sample, priors), toxic_rate
        )
        return _fit_lexicon(
            sample, priors | dict.fromkeys(cooccurring_words, SEED_SEVERITY[INSULTING])
        )


def _select_candidate_words(
    sample: DataFrame, toxic_rate: float, max_words: int
) -> dict[str, float]:
    """Return prior severities for words and stems that occur mostly in toxic documents, most significant first.

    All forms of a stem are weighted equally, regardless of frequency. A word's prior is 0 unless its stem is selected.
    """
    by_label = [
        map_texts(
            sample.filter(col("label") == label),
            "text",
            [],
            _count_words,
            "word string, documents bigint",
        )
        for label in (0, 1)
    ]
    counts = (
        by_label[0]
        .withColumn("toxic", lit(0))
        .union(by_label[1].withColumn("toxic", col("documents")))
    )
    toxic_count = col("toxic")
    doc_count = col("documents")
    word_stats = counts.groupBy("word").agg(
        F.sum(doc_count).alias("documents"), F.sum(toxic_count).alias("toxic")
    )
    word_stats = materialize(word_stats, "labelled-words")

    stem_stats = (
        _explode_stems(word_stats)
        .groupBy("word")
        .agg(avg(toxic_count / doc_count), count("*"))
    )
    stems = _select_significant_words(
        stem_stats.toDF("word", "share", "trials"), toxic_rate, max_words
    )
    priors = dict.fromkeys(_deduplicate_stems(stems), SEED_SEVERITY[INSULTING])

    is_candidate = (toxic_count >= _MIN_TOXIC_DOCUMENTS) & (
        toxic_count >= doc_count * (1 + toxic_rate) / 2
    )
    score = (toxic_count - doc_count * toxic_rate) / sqrt(doc_count)
    for word in _select_top_new_words(
        word_stats.filter(is_candidate), score, max_words
    ):
        priors[word] = (
            0.0
            if priors.keys().isdisjoint(iter_stems(word))
            else SEED_SEVERITY[INSULTING]
        )
    return priors


def _explode_stems(words: DataFrame) -> DataFrame:
    """Explode each row into one row per stem, replacing `word` with the stem."""
    stem_lengths = sequence(length("word") - MAX_SUFFIX_CHARS, length("word") - 1)
    exploded = words.withColumn("chars", explode(stem_lengths)).filter(
        col("chars") >= _MIN_STEM_CHARS
    )
    return exploded.withColumn(
        "word", concat(left("word", "chars"), lit(SUFFIX_WILDCARD))
    ).drop("chars")


def _deduplicate_stems(stems: list[str]) -> list[str]:
    """Deduplicate stems where one is a prefix of another, keeping the first."""
    unique_stems: list[str] = []
    for stem in (stem.removesuffix(SUFFIX_WILDCARD) for stem in stems):
        if not any(
            stem.startswith(other) or other.startswith(stem) for other in unique_stems
        ):
            unique_stems.append(stem)
    return [stem + SUFFIX_WILDCARD for stem in unique_stems]


def _find_cooccurring_words(
    docs: DataFrame, text_column: str, lexicon: Lexicon, toxic_rate: float
) -> list[str]:
    """Find words that usually co-occur with another insult. Duplicate documents count as a single context."""
    severe_words = (
        word
        for word, severity in lexicon.severities.items()
        if severity >= _SURE_SEVERITY
    )
    count_fn = partial(
        _count_cooccurrences,
        frozenset(
            w for w in severe_words if WORD_CLASSES.get(w, INSULTING) == INSULTING
        ),
    )
    schema = "word string, documents bigint, accompanied bigint, companies bigint"
    rate = F.sum("accompanied") / F.sum("documents")
    context_count = bit_count(bit_or("companies"))
    by_word = map_texts(docs, text_column, [], count_fn, schema).groupBy("word")
    word_stats = by_word.agg(
        rate.alias("share"), try_divide(context_count, rate).alias("trials")
    )
    return _select_significant_words(word_stats, toxic_rate)


def _select_significant_words(
    words: DataFrame, base_rate: float, max_words: int | None = None
) -> list[str]:
    """Select words whose `share` of `trials` is significantly above `base_rate`, using the Chernoff bound."""
    rate = col("share")
    complement = 1 - col("share")
    divergence = rate * F.log(rate / base_rate) + coalesce(
        complement * F.log(complement / (1 - base_rate)), lit(0)
    )
    significance = col("trials") * divergence
    is_significant = (rate >= max(_MIN_SHARE, base_rate)) & (
        significance >= -log(_MAX_CHANCE)
    )
    return _select_top_new_words(words.filter(is_significant), significance, max_words)


def _select_top_new_words(
    words: DataFrame, score: Column, max_words: int | None
) -> list[str]:
    new_words = words.filter(~col("word").isin(list(WORD_CLASSES)))
    ranked = new_words.orderBy(F.round(score, 9).desc(), length("word").desc(), "word")
    return (
        (ranked if max_words is None else ranked.limit(max_words))
        .toArrow()["word"]
        .to_pylist()
    )


def _fit_lexicon(sample: DataFrame, priors: dict[str, float]) -> Lexicon:
    weight_fn = partial(
        _compute_word_weights,
        Lexicon(priors),
        {word: index for index, word in enumerate(priors)},
    )
    weights = map_texts(
        sample,
        "text",
        [col("doc_id"), col("label")],
        weight_fn,
        "word int, weight double",
    )
    weights = materialize(weights, "word-uses")
    totals = weights.groupBy("word").agg(F.sum("weight").alias("weight")).toArrow()
    toxic_rows = (
        weights.filter(col("label") == 1)
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("word", "ascending")])
    )
    severities = _fit_severities(
        np.array(list(priors.values())),
        np.bincount(
            totals["word"].to_numpy(), totals["weight"].to_numpy(), len(priors)
        ),
        np.unique(toxic_rows["doc_id"].to_numpy(), return_inverse=True)[1],
        toxic_rows["word"].to_numpy(),
        toxic_rows["weight"].to_numpy(),
    )
    fitted = zip(priors, severities.round(6).tolist())
    # Keep a low-severity entry if dropping it would make the word fall back to a stem's severity.
    required = WORD_CLASSES.keys() | {
        word for word in priors if not (priors.keys() & iter_stems(word)) <= {word}
    }
    return Lexicon(
        {
            word: severity
            for word, severity in fitted
            if severity >= _MIN_SEVERITY or word in required
        }
    )


def _count_cooccurrences(insults: frozenset[str], texts: list[str]) -> dict:
    """Count each word's documents and those with another insult, and sketch its distinct insult sets in 64 bits."""
    doc_counts = Counter()
    cooccurrence_counts = Counter()
    context_sketches = defaultdict(int)
    for words in map(set, map(tokens_of, texts)):
        doc_counts.update(words)
        if doc_insults := words & insults:
            bit = 1 << crc32(" ".join(sorted(doc_insults)).encode()) % 63
            for word in words - doc_insults if len(doc_insults) == 1 else words:
                cooccurrence_counts[word] += 1
                context_sketches[word] |= bit
    return {
        "word": list(doc_counts),
        "documents": list(doc_counts.values()),
        "accompanied": [cooccurrence_counts.get(word, 0) for word in doc_counts],
        "companies": [context_sketches.get(word, 0) for word in doc_counts],
    }


def _count_words(texts: list[str]) -> dict:
    doc_counts = Counter(word for text in texts for word in set(tokens_of(text)))
    return {"word": list(doc_counts), "documents": list(doc_counts.values())}


def _compute_word_weights(
    lexicon: Lexicon, numbers: dict[str, int], texts: list[str]
) -> dict:
    weights = Counter()
    for row_index, text in enumerate(texts):
        for attack in lexicon.attacks(text):
            weights[row_index, numbers[attack.entry]] += attack.weight
    return {
        SOURCE_ROW: [row_index for row_index, _ in weights],
        "word": [word_id for _, word_id in weights],
        "weight": list(weights.values()),
    }


def _fit_severities(
    priors: np.ndarray,
    total_weights: np.ndarray,
    doc_indices: np.ndarray,
    word_ids: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Fit a noisy-OR model by expectation-maximisation, dividing responsibility among each toxic document's words."""
    severities = np.ones(len(priors))
    for _ in range(_ITERATIONS):
        contributions = severities[word_ids] * weights
        scores = -np.expm1(-np.bincount(doc_indices, contributions) - 1e-3)
        expected_counts = np.bincount(
            word_ids, contributions / scores[doc_indices], len(priors)
        )
        severities = np.minimum(
            (expected_counts + _PRIOR_PSEUDOCOUNT * priors)
            / (total_weights + _PRIOR_PSEUDOCOUNT),
            _MAX_SEVERITY,
        )
    return severities
