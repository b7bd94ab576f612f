"""Test the toxicity clause grammar and lexicon learning. All insults and threats are synthetic test data."""

import random
from collections import Counter
from itertools import combinations
from statistics import mean

import pytest
from pyspark.sql.functions import col

from tests.building import frame
from tests.comparing import assert_same_rows, assert_same_table
from tests.llm.corpus import documents, prose, with_conflicting_columns
from wickline.llm import queries
from wickline.llm.support.training import is_held_out
from wickline.llm.tables import LABELS
from wickline.llm.toxicity import (
    TOXIC_FROM,
    drop_toxic,
    grammar,
    learn_lexicon,
    score_toxicity,
)
from wickline.llm.toxicity.lexicon import SEED_LEXICON, WORD_CLASSES, Lexicon

TOXIC_TEXTS = [
    "You are an idiot.",
    "You’re such a LOSER",
    "No, you moron!",
    "What a stupid idiot.",
    "I will kill you.",
    "She said hello, but you are scum.",
    'He wrote "thanks." You idiot!',
    "Du bist ein Trottel.",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "I don't think you're stupid.",
    "Take out the trash.",
    "You won. The clown left.",
    'The note read "you are an idiot".',
    "She said you are an idiot.",
    "I will never hurt you.",
    "You should kill the process.",
]


def test_toxicity_depends_on_clause_context(spark):
    texts = TOXIC_TEXTS + NON_TOXIC_TEXTS
    scores = score_toxicity(documents(spark, enumerate(texts))).collect()
    assert sorted(
        texts[row.doc_id] for row in scores if row.score >= TOXIC_FROM
    ) == sorted(TOXIC_TEXTS)
    assert all(0 < row.score < 1 for row in scores)


def test_attack_includes_clause_span():
    text = "Nice weather. I will hurt you! Goodbye."
    assert [
        (text[a.start : a.end], a.kind, a.word, a.weight)
        for a in SEED_LEXICON.attacks(text)
    ] == [(" I will hurt you!", grammar.THREAT, "hurt", 1.0)]


def test_composed_grammar_matches_sequential_transducers():
    def transduce(fst, symbols, weight):
        paths = [((), weight, 0)]
        for symbol in symbols:
            paths = [
                ((*out, o), w * x, dst)
                for out, w, state in paths
                for o, x, dst in fst.arcs[state][symbol]
            ]
        return [
            (out, w * fst.final_weights[state])
            for out, w, state in paths
            if fst.final_weights[state]
        ]

    transducers = (
        grammar.build_insult_transducer(),
        grammar.build_threat_transducer(),
        grammar.build_target_transducer(),
        grammar.build_negation_transducer(),
        grammar.build_reported_speech_transducer(),
    )
    rng = random.Random(1)
    classes = sorted(set(WORD_CLASSES.values())) + [grammar.WORD] * 4
    for _ in range(300):
        clause = rng.choices(classes, k=rng.randint(0, 12))
        outputs, expected = [(clause, 1.0)], Counter()
        for fst in transducers:
            outputs = [
                output
                for symbols, weight in outputs
                for output in transduce(fst, symbols, weight)
            ]
        for symbols, weight in outputs:
            expected.update(
                {
                    tag: weight
                    for tag in enumerate(symbols)
                    if tag[1] in grammar.ATTACK_TYPES
                }
            )
        assert grammar.clause_grammar().output_weights(
            clause, grammar.ATTACK_TYPES
        ) == pytest.approx(dict(expected))


def test_learns_new_insults_but_not_nearby_neutral_words(spark):
    texts = [f"{prose(n, 9)} you blorp. {'weekend' * (n % 3 == 0)}" for n in range(30)]
    texts += [f"{prose(n, 9)} you clown" for n in range(30, 90)]
    labels = frame(
        spark,
        "doc_id bigint, toxic int",
        [(n, int(n < 30)) for n in range(90)] + [(90, 1), (91, None)],
    )
    docs = with_conflicting_columns(
        documents(spark, enumerate([*texts, None, "unjudged"]))
    )
    severities = learn_lexicon(docs, with_conflicting_columns(labels)).severities
    assert (
        severities["blorp"] > 3
        and severities["clown"] < 0.1
        and "weekend" not in severities
    )
    assert severities["idiot"] == SEED_LEXICON.severities["idiot"]


def test_learns_all_words_that_cooccur_with_insults(spark):
    new_words = prose(1000, 12).split()
    insults = ["idiot", "moron", "loser", "scum", "stupid", "trottel"]
    texts = [f"{prose(n, 9)} {'you idiot' * (n < 5)}" for n in range(100)]
    texts += [
        f"you {' '.join(context)} {word}"
        for word in new_words
        for context in combinations(insults, 3)
    ]
    labels = frame(
        spark, "doc_id bigint, toxic int", [(n, int(n < 5)) for n in range(100)]
    )
    lexicon = learn_lexicon(documents(spark, enumerate(texts)), labels, max_new_words=3)
    assert set(new_words) <= lexicon.severities.keys()
    scores = score_toxicity(
        documents(spark, enumerate(f"You {word}!" for word in new_words)), lexicon
    ).collect()
    assert all(row.score >= TOXIC_FROM for row in scores)


def test_lexicon_lookup_falls_back_to_longest_stem():
    lexicon = Lexicon({"blorp*": 3.0, "blorpi*": 1.0, "blorpen": 0.0, "you*": 1.0})
    words = [
        "blorps",
        "blorpish",
        "blorpen",
        "blorp",
        "blorpendously",
        "unblorps",
        "your",
    ]
    assert [lexicon.entry_of(word) for word in words] == [
        "blorp*",
        "blorpi*",
        "blorpen",
        None,
        None,
        None,
        None,
    ]
    assert [(a.word, a.entry, a.weight) for a in lexicon.attacks("You BLORPS!")] == [
        ("blorps", "blorp*", 1.0)
    ]
    assert list(Lexicon({}).attacks("You idiot")) == []


def test_generalises_to_unseen_inflections(spark):
    texts = [
        f"{prose(n, 9)} you blorp{suffix}."
        for n, suffix in enumerate(["s", "er", "ing", "o", "ade", "us"])
    ]
    texts += [f"{prose(n, 9)} you blorp." for n in range(6, 60)]
    labels = frame(
        spark, "doc_id bigint, toxic int", [(n, int(n < 6)) for n in range(60)]
    )
    lexicon = learn_lexicon(documents(spark, enumerate(texts)), labels)
    unseen_docs = documents(
        spark, enumerate(["You are blorpy.", "You are not blorpy.", "You blorp."])
    )
    assert [
        row.doc_id
        for row in score_toxicity(unseen_docs, lexicon).collect()
        if row.score >= TOXIC_FROM
    ] == [0]


def test_handles_nulls_duplicate_rows_and_long_texts(spark):
    clean, toxic = [(1, None), (2, ""), (None, "Hello"), (3, "Hello")], [
        (3, TOXIC_TEXTS[0]),
        (3, TOXIC_TEXTS[0]),
        (None, TOXIC_TEXTS[0]),
    ]
    toxic += [(4, f"{prose(1, 200_000)} you idiot"), (5, "idiot " * 20_000)]
    docs = with_conflicting_columns(documents(spark, clean + toxic))
    result = score_toxicity(docs).select(
        "doc_id", col("score") == 0, col("score").between(TOXIC_FROM, 1)
    )
    assert_same_rows(
        result,
        [(n, True, False) for n, _ in clean] + [(n, False, True) for n, _ in toxic],
    )
    assert_same_table(
        drop_toxic(docs), with_conflicting_columns(documents(spark, clean))
    )


def test_handles_empty_input(spark):
    assert (
        learn_lexicon(documents(spark, []), frame(spark, LABELS.schema, []))
        == SEED_LEXICON
    )
    assert score_toxicity(documents(spark, [])).collect() == []


def test_recall_and_false_positive_rate_on_held_out_documents(spark, large_dir):
    assert queries.training_labels(spark, large_dir).filter(is_held_out()).isEmpty()
    scored = (
        queries.toxicity_scores(spark, large_dir)
        .filter("held_out")
        .join(LABELS.read(spark, large_dir), "doc_id")
    )
    rows = scored.collect()
    assert mean(row.predicted for row in rows if not row.toxic) <= 0.005
    assert mean(row.predicted for row in rows if row.toxic and row.quality) >= 0.95
    # Some low-quality documents are labelled toxic but no longer contain an insult, which limits overall recall.
    assert mean(row.predicted for row in rows if row.toxic) >= 0.9
