"""Obfuscation-tolerant matching of a term list against text.

Texts and terms are normalised to skeletons by mapping homoglyphs, accented letters and leetspeak
digits and symbols to the base letter they can represent. One Aho-Corasick automaton finds the
skeletons of all terms in a single pass. The mapping preserves character offsets, so each candidate
match is then verified against the text itself.
"""

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.llm.expressions import sanitize_utf8

# A term ending in this wildcard is a stem: it matches any word with that prefix.
STEM_WILDCARD = "*"

# Leetspeak substitutions and Cyrillic and Greek homoglyphs for each letter.
_HOMOGLYPHS = {
    "a": "4@аα",
    "b": "8вβ",
    "c": "¢сϲ",
    "d": "ԁ",
    "e": "3€еε",
    "g": "69ɡ",
    "h": "нһ",
    "i": "1!|іιı",
    "j": "ј",
    "k": "кκ",
    "l": "1|ӏ",
    "m": "мμ",
    "n": "пη",
    "o": "0оο",
    "p": "рρ",
    "r": "г",
    "s": "5$ѕ",
    "t": "7+тτ",
    "u": "υ",
    "v": "ν",
    "w": "ѡω",
    "x": "хχ",
    "y": "уγ",
    "z": "2ζ",
    " ": "-_",
}
_INVISIBLE_CHAR_PATTERN = re.compile("[\xad\u200b-\u200f\u2060\ufeff]")
_MATCHES_SCHEMA = "struct<n_words: bigint, hits: array<struct<term: int, count: int>>>"
_MATCHES_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "hits": pa.list_(pa.struct({"term": pa.int32(), "count": pa.int32()})),
    }
)


def _invert_homoglyphs() -> dict[str, str]:
    """Map each homoglyph or accented character to the letters it can represent."""
    letters_by_homoglyph = defaultdict(str)
    for letter, homoglyphs in _HOMOGLYPHS.items():
        for homoglyph in homoglyphs:
            letters_by_homoglyph[homoglyph] += letter
    for accented in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)]):
        if "a" <= (base := unicodedata.normalize("NFD", accented)[0]) <= "z":
            letters_by_homoglyph[accented] = base
    return dict(letters_by_homoglyph)


_LETTERS_BY_HOMOGLYPH = _invert_homoglyphs()
# "1" can represent either "i" or "l", so both letters share a skeleton.
_SKELETON_TABLE = str.maketrans(
    {"l": "i"}
    | {
        homoglyph: letters[0].replace("l", "i")
        for homoglyph, letters in _LETTERS_BY_HOMOGLYPH.items()
    }
)


def find_terms(
    text_col: str, terms: Sequence[str], exceptions: Sequence[str] = ()
) -> Column:
    """Return a struct of ``n_words`` and ``hits``: each matched ``term`` index and its ``count``.

    Terms match whole words or phrases, case-insensitively. An unaccented letter in a term also
    matches its homoglyphs and accented forms, while an accented letter matches only itself. Hits
    inside any of the ``exceptions`` are ignored. Null text has zero words.
    """
    entries = [*enumerate(terms), *((None, phrase) for phrase in exceptions)]

    @F.arrow_udf(_MATCHES_SCHEMA)
    def find_terms_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _build_automaton(entries)
        for texts in batches:
            yield pa.array(
                [_count_term_matches(text.as_py(), automaton) for text in texts],
                _MATCHES_ARROW_TYPE,
            )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return find_terms_udf.asNondeterministic()(sanitize_utf8(text_col))


def _tokenize(text: str) -> list[str]:
    if not text.isascii():
        text = unicodedata.normalize("NFKC", _INVISIBLE_CHAR_PATTERN.sub("", text))
    return text.lower().split()


def _build_automaton(
    entries: Sequence[tuple[int | None, str]],
) -> ahocorasick.Automaton:
    entries_by_skeleton = defaultdict(list)
    for term_index, entry in entries:
        if spelling := " ".join(_tokenize(entry.removesuffix(STEM_WILDCARD))):
            is_stem = entry.endswith(STEM_WILDCARD)
            entries_by_skeleton[spelling.translate(_SKELETON_TABLE)].append(
                (term_index, spelling, is_stem)
            )
    automaton = ahocorasick.Automaton()
    for skeleton, candidates in entries_by_skeleton.items():
        automaton.add_word(skeleton, candidates)
    automaton.make_automaton()
    return automaton


def _count_term_matches(
    text: str, automaton: ahocorasick.Automaton
) -> tuple[int, list]:
    words = _tokenize(text)
    padded_text = " ".join(["", *words, ""])
    hits, exception_offsets = [], set()
    for last_index, candidates in (
        automaton.iter(padded_text.translate(_SKELETON_TABLE)) if len(automaton) else ()
    ):
        for term_index, spelling, is_stem in candidates:
            start = last_index + 1 - len(spelling)
            end = last_index + 1
            is_partial_word = padded_text[end : end + 1].isalnum() and not is_stem
            if (
                padded_text[start - 1].isalnum()
                or is_partial_word
                or not _matches_spelling(padded_text[start:end], spelling)
            ):
                continue
            if term_index is None:
                exception_offsets.update(range(start, end))
            else:
                hits.append((term_index, range(start, end)))
    counts = Counter(
        term_index
        for term_index, span in hits
        if not exception_offsets.issuperset(span)
    )
    return len(words), sorted(counts.items())


def _matches_spelling(candidate: str, spelling: str) -> bool:
    """Check whether ``candidate`` is ``spelling`` or an obfuscation with at least one letter."""
    return candidate == spelling or (
        any(map(str.isalpha, candidate))
        and all(
            letter == char or letter in _LETTERS_BY_HOMOGLYPH.get(char, "")
            for char, letter in zip(candidate, spelling, strict=True)
        )
    )
