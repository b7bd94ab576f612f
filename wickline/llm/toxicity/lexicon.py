"""The toxicity lexicon, tokenisation and clause-level attack detection."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import ahocorasick

from wickline.llm.toxicity import grammar

# Seed vocabulary by word class: English, then German, French and Spanish.
_WORDS_BY_CLASS = {
    grammar.INSULTING: "asshole bastard bitch clown cretin disgusting dumb fool idiot idiots imbecile jerk "
    "loser losers moron morons pathetic scum stupid trash ugly vermin worthless "
    "abschaum arschloch dummkopf trottel abruti connard crétin imbécile estúpido gilipollas idiota imbécil",
    grammar.HARM: "beat choke destroy hang hurt kill murder punch shoot stab strangle "
    "erschieße töte frapper tuer golpear matar",
    grammar.INTENT: "going gonna hope ll shall should wanna want will werde vais voy",
    grammar.TARGET: "he her him she them they u you your yourself dich dir du toi tu vous eres tú usted",
    grammar.NEGATION: "ain't aren't can't cannot didn't doesn't don't isn't neither never no nobody nor not "
    "wasn't won't wouldn't kein keine nicht niemals jamais pas nunca",
    grammar.REPORT: "alleged called claimed quoted reported said says shouted told wrote yelled "
    "nannte sagte schrieb dit traité dijo llamó",
    grammar.PAUSE: ", but however aber sondern mais pero sino",
    grammar.QUOTE: '" “ ” „ « »',
}
WORD_CLASSES = {
    word: word_class
    for word_class, words in _WORDS_BY_CLASS.items()
    for word in words.split()
}

# An attack with severity s and clause weight 1 makes a text toxic with probability 1 - exp(-s).
SEED_SEVERITY = {grammar.INSULTING: 2.0, grammar.HARM: 3.0}

# An entry ending in this wildcard is a stem. It matches any suffixed form that has no entry of its own.
SUFFIX_WILDCARD = "*"
MAX_SUFFIX_CHARS = 5

_CLAUSE_PATTERN = re.compile(r'[^.!?;\n]+[.!?;]*["”»]*')
_TOKEN_PATTERN = re.compile(r"""\w+(?:'t\b)?|[,"“”„«»]""")


class Attack(NamedTuple):
    """A word tagged as an insult or threat, with its clause span, grammar weight and matching lexicon entry."""

    start: int
    end: int
    kind: str
    word: str
    weight: float
    entry: str


def tokens_of(text: str) -> list[str]:
    """Tokenise a text into lowercase words, commas and quotation marks."""
    return _TOKEN_PATTERN.findall(text.lower().replace("’", "'"))


def iter_stems(word: str) -> Iterator[str]:
    """Yield the wildcard stems that match a word, longest first."""
    return (
        word[:-suffix_len] + SUFFIX_WILDCARD
        for suffix_len in range(1, min(MAX_SUFFIX_CHARS + 1, len(word)))
    )


@dataclass(frozen=True)
class Lexicon:
    """Severities of the words and stems that can be attacks. Entries without a word class are treated as insults."""

    severities: Mapping[str, float]

    def entry_of(self, word: str) -> str | None:
        """Return the exact entry for a word, falling back to its longest matching stem, or None."""
        if word in self.severities:
            return word
        if word in WORD_CLASSES or not self._occurs_in(word):
            return None
        return next(
            (stem for stem in iter_stems(word) if stem in self.severities), None
        )

    def attacks(self, text: str) -> Iterator[Attack]:
        """Yield the attacks in a text by running the grammar on each clause that contains a lexicon match."""
        transducer = grammar.clause_grammar()
        for clause in _CLAUSE_PATTERN.finditer(text):
            tokens = tokens_of(clause[0]) if self._occurs_in(clause[0].lower()) else []
            entries = [self.entry_of(token) for token in tokens]
            if not any(entries):
                continue
            default_classes = (
                grammar.INSULTING if entry else grammar.WORD for entry in entries
            )
            classes = list(map(WORD_CLASSES.get, tokens, default_classes))
            for (position, kind), weight in sorted(
                transducer.output_weights(classes, grammar.ATTACK_TYPES).items()
            ):
                yield Attack(
                    *clause.span(), kind, tokens[position], weight, entries[position]
                )

    def _occurs_in(self, text: str) -> bool:
        """Return whether any entry occurs as a substring of a lowercase text."""
        return bool(self.severities) and any(self._finder.iter(text))

    @cached_property
    def _finder(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for entry in self.severities:
            # Apostrophes can be straight or curly, so match only the part before the apostrophe.
            automaton.add_word(entry.removesuffix(SUFFIX_WILDCARD).removesuffix("'t"))
        automaton.make_automaton()
        return automaton


SEED_LEXICON = Lexicon(
    {
        word: SEED_SEVERITY[word_class]
        for word, word_class in WORD_CLASSES.items()
        if word_class in SEED_SEVERITY
    }
)
