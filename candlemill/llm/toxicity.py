"""Toxicity scoring with a weighted lexicon.

Texts and terms get the same normalization, to handle obfuscation by homoglyphs, accents, leetspeak
and invisible characters. A single Aho-Corasick pass finds all terms and exception phrases. The
weights of terms outside those phrases are summed and divided by the text length.
"""

import re
import unicodedata
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.columns import with_struct_fields
from candlemill.llm.texts import CharacterMap, map_texts

# A starter lexicon of common English insults and their weights. A trailing * matches any suffix.
INSULTS = {
    "clown": 0.6,
    "cretin*": 1.0,
    "disgusting": 0.6,
    "dumb": 0.6,
    "idiot*": 1.0,
    "imbecil*": 1.0,
    "jerk": 0.6,
    "kill yourself": 1.0,
    "loser*": 0.8,
    "moron*": 1.0,
    "pathetic": 0.8,
    "scum*": 1.0,
    "shut up": 0.6,
    "stupid*": 0.8,
    "trash": 0.6,
    "worthless": 0.8,
}

# Allowlisted phrases in which a lexicon term would be a false positive.
HARMLESS_PHRASES = (
    "biggest losers",
    "circus clown",
    "dumb luck",
    "expire worthless",
    "gainers and losers",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "soap scum",
    "trash bag",
    "trash can",
    "winners and losers",
)

# Maps each Latin letter to its Cyrillic and Greek homoglyphs and leetspeak digits.
# "1" can mean "i" or "l", so "l" is normalized to "i" as well.
_HOMOGLYPHS = {
    "a": "аα4",
    "b": "вβ8",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε3",
    "g": "9",
    "h": "нһΗ",
    "i": "іιıl1",
    "j": "ј",
    "k": "кκ",
    "m": "мΜ",
    "n": "ηΝ",
    "o": "оο0",
    "p": "рρ",
    "s": "ѕ5",
    "t": "тτ7",
    "u": "υμ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уΥ",
    "z": "Ζ",
}
_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}

# These symbols count as letters only directly before a letter or digit, otherwise as punctuation.
_SYMBOL_TO_LETTER = {"@": "a", "$": "s"}
_SYMBOL_IN_WORD = re.compile(r"[@$](?=[^\W_])")

# Smoothing term added to the word count to limit the impact of one match in a very short text.
_PADDING_WORDS = 20


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, exception phrases, and the density (weight per word) that scores 0.5."""

    terms: Mapping[str, float] = field(default_factory=lambda: dict(INSULTS))
    exceptions: Sequence[str] = HARMLESS_PHRASES
    midpoint: float = 0.005

    def score(self, text: Column) -> Column:
        """Return a score that is 0 with no matching terms and approaches 1 as density increases."""

        def make_scorer() -> Callable[[str], float]:
            matcher = LexiconMatcher(self)

            def score_text(text: str) -> float:
                density = matcher.density(matcher.fold(text))
                return density / (density + self.midpoint)

            return score_text

        return map_texts(text, make_scorer, "double")


def with_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a toxicity ``score`` and a ``predicted`` label: 1 if the score is at least 0.5, else 0.

    Only ``text`` is read, without truncation. Null and empty texts score 0. If several terms start
    at the same word, only the highest weight counts. Duplicate rows are preserved.
    """
    scored = with_struct_fields(
        docs, F.struct(lexicon.score(F.col("text")).alias("score"))
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


class LexiconMatcher:
    """A lexicon compiled into an Aho-Corasick automaton for matching normalized text."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._characters = CharacterMap(_fold_character)
        weights: dict[str, float | None] = {}
        for term, weight in sorted(lexicon.terms.items(), key=lambda entry: entry[1]):
            weights[self.pattern(term)] = weight
        weights |= dict.fromkeys(map(self.pattern, lexicon.exceptions))

        self._automaton = ahocorasick.Automaton()
        for pattern, weight in weights.items():
            if not pattern.isspace():
                self._automaton.add_word(pattern, (len(pattern), weight))
        self._automaton.make_automaton()

    def fold(self, text: str) -> str:
        """Normalize text to plain lowercase words, separated and surrounded by single spaces."""
        if any(symbol in text for symbol in _SYMBOL_TO_LETTER):
            text = _SYMBOL_IN_WORD.sub(lambda match: _SYMBOL_TO_LETTER[match[0]], text)
        return f" {self._characters.words(text)} "

    def pattern(self, term: str) -> str:
        """Return a term's normalized search pattern, using spaces to enforce word boundaries."""
        return self.fold(term)[:-1] if term.endswith("*") else self.fold(term)

    def density(self, normalized: str) -> float:
        """Return the term weight per word of normalized text, ignoring exception phrases."""
        if not len(self._automaton):
            return 0.0
        max_weights: dict[int, float] = {}
        exempt_offsets: set[int] = set()
        for end, (length, weight) in self._automaton.iter(normalized):
            start = end - length + 1
            if weight is None:
                exempt_offsets.update(range(start, end))
            else:
                max_weights[start] = max(weight, max_weights.get(start, 0.0))
        total = sum(
            weight
            for start, weight in max_weights.items()
            if start not in exempt_offsets
        )
        return total / (normalized.count(" ") - 1 + _PADDING_WORDS) if total else 0.0


def _fold_character(character: str) -> str:
    if unicodedata.category(character) in ("Mn", "Me", "Cf"):
        return ""
    base = unicodedata.normalize("NFKD", character)[0]
    lower = base.lower()[0]
    latin = (
        _HOMOGLYPH_TO_LATIN.get(character)
        or _HOMOGLYPH_TO_LATIN.get(base)
        or _HOMOGLYPH_TO_LATIN.get(lower)
    )
    return latin or (lower if lower.isalnum() else " ")
