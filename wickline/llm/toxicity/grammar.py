"""The clause grammar: five small transducers over word classes, composed into one.

The insult and threat transducers can each tag a word as an attack. The target transducer accepts only paths with
exactly one attack tag and weights them by whether the attack targets a person. Negation and reported speech then
down-weight it. A path's weight is the multiplier applied to the tagged word's severity in that clause.
"""

from collections.abc import Iterator
from functools import cache, reduce

from wickline.llm.toxicity.transducers import Arc, Transducer

# Word classes, followed by the two attack tags.
(
    WORD,
    INSULTING,
    HARM,
    INTENT,
    TARGET,
    NEGATION,
    REPORT,
    QUOTE,
    PAUSE,
    INSULT,
    THREAT,
) = _ALPHABET = (
    "word insulting harm intent target negation report quote pause insult threat".split()
)
ATTACK_TYPES = frozenset((INSULT, THREAT))

# Window sizes, in tokens, within which a cue word applies.
_CONTEXT_WINDOW = 4
_OBJECT_WINDOW = 2

_CONSECUTIVE_INSULT_WEIGHT = 1.5
_NO_INTENT_WEIGHT = 0.5
_UNTARGETED_WEIGHTS = {INSULT: 0.4, THREAT: 0.02}
_NEGATION_WEIGHT = 0.05
_REPORTED_SPEECH_WEIGHT = 0.15


@cache
def clause_grammar() -> Transducer:
    """Compose the five transducers into one."""
    return reduce(
        Transducer.compose,
        (
            build_insult_transducer(),
            build_threat_transducer(),
            build_target_transducer(),
            build_negation_transducer(),
            build_reported_speech_transducer(),
        ),
    )


def build_insult_transducer() -> Transducer:
    """Build a transducer that optionally tags an insulting word, with a higher weight directly after another."""

    def transition(after_insult: bool, symbol: str) -> Iterator[Arc]:
        yield symbol, 1.0, symbol == INSULTING
        if symbol == INSULTING:
            yield INSULT, _CONSECUTIVE_INSULT_WEIGHT if after_insult else 1.0, True

    return Transducer.explore(_ALPHABET, False, transition)


def build_threat_transducer() -> Transducer:
    """Build a transducer that optionally tags a harm verb, with full weight only shortly after an intent word."""

    def transition(window: int, symbol: str) -> Iterator[Arc]:
        next_window = _CONTEXT_WINDOW if symbol == INTENT else max(window - 1, 0)
        yield symbol, 1.0, next_window
        if symbol == HARM:
            yield THREAT, 1.0 if window else _NO_INTENT_WEIGHT, next_window

    return Transducer.explore(_ALPHABET, 0, transition)


def build_target_transducer() -> Transducer:
    """Build a transducer that accepts exactly one attack tag and down-weights untargeted attacks.

    An insult is targeted if a person is mentioned shortly before or after it, and a threat if its object is a person.
    """
    before_attack, done = "before", ("done", 0)

    def transition(state: tuple[str, int], symbol: str) -> Iterator[Arc]:
        phase, window = state
        if symbol in ATTACK_TYPES:
            if phase == before_attack:
                yield symbol, 1.0, (
                    done if symbol == INSULT and window else (symbol, _OBJECT_WINDOW)
                )
        elif phase == before_attack:
            yield symbol, 1.0, (
                before_attack,
                _CONTEXT_WINDOW + 1 if symbol == TARGET else max(window - 1, 0),
            )
        elif state == done or symbol == TARGET:
            yield symbol, 1.0, done
        elif window > 1:
            yield symbol, 1.0, (phase, window - 1)
        else:
            yield symbol, _UNTARGETED_WEIGHTS[phase], done

    final_weights = {before_attack: 0.0, **_UNTARGETED_WEIGHTS}
    return Transducer.explore(
        _ALPHABET,
        (before_attack, 0),
        transition,
        lambda state: final_weights.get(state[0], 1.0),
    )


def build_negation_transducer() -> Transducer:
    """Build a transducer that down-weights an attack shortly after a negation, unless a comma or "but" intervenes."""

    def transition(window: int, symbol: str) -> Iterator[Arc]:
        next_window = {NEGATION: _CONTEXT_WINDOW, PAUSE: 0}.get(
            symbol, max(window - 1, 0)
        )
        yield symbol, (
            _NEGATION_WEIGHT if window and symbol in ATTACK_TYPES else 1.0
        ), next_window

    return Transducer.explore(_ALPHABET, 0, transition)


def build_reported_speech_transducer() -> Transducer:
    """Build a transducer that down-weights an attack inside quotes, or between a reporting verb and the next pause."""

    def transition(state: tuple[bool, bool], symbol: str) -> Iterator[Arc]:
        quoted, reporting = state
        next_state = quoted != (symbol == QUOTE), symbol == REPORT or (
            reporting and symbol not in (PAUSE, QUOTE)
        )
        yield symbol, (
            _REPORTED_SPEECH_WEIGHT
            if (quoted or reporting) and symbol in ATTACK_TYPES
            else 1.0
        ), next_state

    return Transducer.explore(_ALPHABET, (False, False), transition)
