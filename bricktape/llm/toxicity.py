"""Toxicity scoring with a weighted lexicon, matched by Aho-Corasick on normalized text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bricktape.llm.batches import ship_package
from bricktape.llm.corpus import text_or_empty

THRESHOLD = 0.7
# A lexicon is broadcast, so its size is limited.
MAX_TERMS = 1_000_000
# Added to the word count to limit the impact of a single match in a very short text.
LENGTH_PRIOR = 20

# Harmless English phrases containing words that are offensive on their own.
ALLOWLIST_PHRASES = (
    "class clown",
    "clown fish",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash can",
)

# Normalized form of a 1 within a word. It matches both i and l, which don't match each other.
I_OR_L_WILDCARD = "|"

# Cyrillic, Greek and other homoglyphs of each Latin letter.
_HOMOGLYPHS = {
    "a": "аα",
    "b": "вβ",
    "c": "с",
    "d": "ԁ",
    "e": "еε",
    "g": "ɡ",
    "h": "нһ",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "l": "ӏł",
    "m": "м",
    "n": "η",
    "o": "оοø",
    "p": "рρ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "у",
}
_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}
# Maps digits and symbols to the letters they represent within a word.
_LEETSPEAK_TABLE = str.maketrans("01345789@$¢€", f"o{I_OR_L_WILDCARD}eastbgasce")
_LEETSPEAK_PATTERN = re.compile("[0-9@$¢€]+")


class _NormalizationTable(dict):
    """Maps each code point to its normalized form, computed and cached on first lookup."""

    def __missing__(self, code_point: int) -> str:
        visible_chars = (
            _HOMOGLYPH_TO_LATIN.get(c, c)
            for c in chr(code_point).casefold()
            if unicodedata.category(c) != "Cf"
        )
        self[code_point] = "".join(
            c if _is_word_character(c) else " " for c in visible_chars
        )
        return self[code_point]


_NORMALIZATION_TABLE = _NormalizationTable()


def normalize_words(text: str) -> list[str]:
    """Split text into case-folded words, removing invisible characters and replacing homoglyphs.

    Leetspeak is decoded only next to a letter, so numbers and prices aren't turned into words.
    Accents are preserved, since in many languages they distinguish an insult from a harmless word.
    """
    normalized = unicodedata.normalize("NFKC", text).translate(_NORMALIZATION_TABLE)
    return _LEETSPEAK_PATTERN.sub(_decode_leetspeak, f" {normalized} ").split()


def _is_word_character(character: str) -> bool:
    return (
        unicodedata.category(character)[0] in "LMN"
        or ord(character) in _LEETSPEAK_TABLE
    )


def _decode_leetspeak(run: re.Match) -> str:
    is_standalone = run.string[run.start() - 1] == run.string[run.end()] == " "
    return run[0] if is_standalone else run[0].translate(_LEETSPEAK_TABLE)


def _collapse_ambiguous_chars(text: str) -> str:
    return text.replace("l", "i").replace(I_OR_L_WILDCARD, "i")


def _matches_with_wildcards(text: str, pattern: str) -> bool:
    """Return whether two strings with the same collapsed form differ only at wildcard positions."""
    return text == pattern or all(
        a == b or I_OR_L_WILDCARD in (a, b) for a, b in zip(text, pattern)
    )


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, and allowlisted phrases within which matches are ignored.

    A term is a word or phrase that must match whole words; a trailing ``*`` makes its last word a
    prefix match. A text's density is the weight of its matches per word. A density of ``limit``
    scores exactly ``THRESHOLD``, zero density scores 0, and higher densities approach 1.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ALLOWLIST_PHRASES
    limit: float = 0.005

    def __post_init__(self) -> None:
        if len(self.weights) + len(self.exceptions) > MAX_TERMS:
            raise ValueError(f"a lexicon may have at most {MAX_TERMS} entries")
        if not (
            self.limit > 0 and all(weight >= 0 for weight in self.weights.values())
        ):
            raise ValueError(
                "the limit must be positive, and no weight may be negative"
            )


class Matcher:
    """Finds all terms and allowlisted phrases of a lexicon in one pass over a text."""

    def __init__(self, lexicon: Lexicon):
        self._lexicon = lexicon
        self._automaton = ahocorasick.Automaton()
        for term in sorted(lexicon.weights, key=lexicon.weights.get):
            self._add(term, term)
        for phrase in lexicon.exceptions:
            self._add(phrase, None)

    def matches(self, words: list[str]) -> list[tuple[int, str]]:
        """Return (position, term) for matches in normalized words, outside allowlisted phrases."""
        if not len(self._automaton):
            return []
        if self._automaton.kind != ahocorasick.AHOCORASICK:
            self._automaton.make_automaton()
        text = f" {' '.join(words)} "
        hits = [
            (end - len(pattern), end, term)
            for end, patterns in self._automaton.iter(_collapse_ambiguous_chars(text))
            for pattern, term in patterns.items()
            if _matches_with_wildcards(text[end + 1 - len(pattern) : end + 1], pattern)
        ]
        allowlist_spans = sorted(
            (start, end) for start, end, term in hits if term is None
        )
        starts = [start for start, _ in allowlist_spans]
        max_ends = list(
            accumulate((end for _, end in allowlist_spans), max, initial=-1)
        )
        return [
            (start, term)
            for start, end, term in hits
            if end > max_ends[bisect_right(starts, start)]
        ]

    def density(self, text: str) -> float:
        """Return smoothed match weight per word, using the highest weight per start position."""
        words, max_weights = normalize_words(text), {}
        for start, term in self.matches(words):
            max_weights[start] = max(
                max_weights.get(start, 0.0), self._lexicon.weights[term]
            )
        return sum(max_weights.values()) / (len(words) + LENGTH_PRIOR)

    def score(self, text: str) -> float:
        return 1 - (1 - THRESHOLD) ** (self.density(text) / self._lexicon.limit)

    def _add(self, phrase: str, term: str | None) -> None:
        if words := normalize_words(phrase):
            pattern = " " + " ".join(words) + ("" if phrase.endswith("*") else " ")
            key = _collapse_ambiguous_chars(pattern)
            self._automaton.add_word(
                key, self._automaton.get(key, {}) | {pattern: term}
            )


def with_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a toxicity ``score`` in [0, 1], and ``predicted``: 1 at or above ``THRESHOLD``, else 0.

    Scores each row's full text without a shuffle. A null or empty text scores 0. Existing columns
    with those two names are overwritten, and all others are preserved.
    """
    scored = docs.withColumn("score", _score(docs.sparkSession, lexicon))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to rows whose text scores below ``threshold``; null and empty texts are kept."""
    return docs.filter(_score(docs.sparkSession, lexicon) < threshold)


def _score(spark: SparkSession, lexicon: Lexicon) -> Column:
    ship_package(spark)
    broadcast_lexicon = spark.sparkContext.broadcast(lexicon)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(broadcast_lexicon.value)
        for texts in batches:
            yield pa.array(
                [matcher.score(text.as_py()) for text in texts], pa.float64()
            )

    return score(text_or_empty("text"))
