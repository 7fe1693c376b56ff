"""License text detection using n-gram diagonal voting.

Each word n-gram in a text is joined to the template n-grams on its hash. Every match votes for a
diagonal: its position in the text minus its position in the template. An exact copy of a template
puts all its votes on one diagonal, and each inserted or deleted word shifts the remaining votes to
an adjacent one. Nearby diagonals are merged into a candidate span, which is then scored against
the template. Words are runs of ASCII letters, digits and any non-ASCII characters, with only A to Z
lowercased.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions import with_columns_evaluated_once
from meterlake.functions.text import ascii_lower
from meterlake.llm.expressions import (
    NON_ALPHANUMERIC_PATTERN,
    let,
    split_words,
    word_ngrams,
)
from meterlake.llm.frames import document_key
from meterlake.llm.license_templates import TEMPLATES, LicenseTemplate
from meterlake.operators.lookup import Lookup

# Templates are broadcast, so cap their size. All published licenses combined are well under this.
MAX_TEMPLATE_WORDS = 1_000_000


@dataclass(frozen=True)
class ScanSettings:
    """Thresholds for matching text against license templates.

    Attributes:
        gram_words: n-gram size k. Shorter templates use the length of the shortest template.
        verbatim_below: templates with fewer words are treated as names and must match exactly.
        max_drift: maximum gap between diagonals that are merged.
        min_votes: minimum votes for a span to be scored, as a fraction of the template's n-grams.
        min_similarity: minimum Dice coefficient between the span's and the template's word bigrams.
    """

    gram_words: int = 4
    verbatim_below: int = 20
    max_drift: int = 8
    min_votes: float = 0.25
    min_similarity: float = 0.7


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Return doc_id, n_words and license ``matches``, sorted by position, for each row of ``docs``.

    Each match has first_word and end_word (zero-based, end exclusive), the ``template`` index in
    ``templates``, its label and a similarity from 0 to 1. License names match at every occurrence.
    When longer templates match the same span, only the most similar are kept.

    Null text has zero words and no matches. Duplicate rows each get the same result, ids may be
    null, and other columns are ignored.
    """
    templates_df = _normalize_templates(docs, templates, settings)
    texts = docs.select(document_key().alias("doc"), "text")
    spans = _merge_diagonals(_count_diagonal_votes(texts, templates_df), settings)
    template_lookup = F.broadcast(
        templates_df.select("template", "label", "verbatim", "wording")
    )
    span = F.struct(
        "first_word", "end_word", "template", "label", "verbatim", "wording"
    )
    spans_by_doc = (
        spans.join(template_lookup, "template")
        .groupBy("doc")
        .agg(F.collect_list(span).alias("spans"), F.lit(1).alias("rows"))
    )
    joined = Lookup.of(spans_by_doc, ["doc"], weight="rows").attach(texts, "left")

    words = F.col("words")
    scored_spans = F.transform(
        F.coalesce("spans", F.array()), lambda span: _score_span(span, words)
    )
    matches = F.filter(
        scored_spans, lambda match: match["similarity"] >= settings.min_similarity
    )
    return with_columns_evaluated_once(
        joined, words=split_words("text", NON_ALPHANUMERIC_PATTERN)
    ).select(
        "doc.doc_id",
        F.size(words).cast("bigint").alias("n_words"),
        F.sort_array(let(matches, _suppress_overlapping_matches)).alias("matches"),
    )


def _normalize_templates(
    docs: DataFrame, templates: Sequence[LicenseTemplate], settings: ScanSettings
) -> DataFrame:
    """Build a DataFrame of normalised, non-empty templates, each with its n-gram size ``k``."""
    normalized_texts = [
        re.sub(
            f"{NON_ALPHANUMERIC_PATTERN}+", " ", template.text.encode().lower().decode()
        ).strip(" ")
        for template in templates
    ]
    word_counts = {
        index: text.count(" ") + 1
        for index, text in enumerate(normalized_texts)
        if text
    }
    if not 0 < sum(word_counts.values()) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Templates must have from 1 to {MAX_TEMPLATE_WORDS} words in all"
        )
    rows, min_length = [], min(word_counts.values())
    for index, length in word_counts.items():
        k = settings.gram_words if length >= settings.gram_words else min_length
        is_verbatim = length < max(settings.verbatim_below, 2)
        rows.append(
            (
                index,
                templates[index].label,
                normalized_texts[index],
                k,
                length - k + 1,
                is_verbatim,
            )
        )
    column_names = ("template", "label", "wording", "k", "grams", "verbatim")
    columns = [
        F.lit(list(values)).alias(name)
        for name, values in zip(column_names, zip(*rows))
    ]
    return docs.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.arrays_zip(*columns))
    )


def _explode_ngram_hashes(
    df: DataFrame, text_col: str, ngram_sizes: Sequence[int]
) -> DataFrame:
    """Explode text into one n-gram ``hash`` per word position (``place``) and n-gram ``size``.

    Uses full Unicode lowercasing, which is faster than ASCII-only lowercasing and can only add
    votes. N-grams that extend past the end of the text have a null hash.
    """
    other_cols = [name for name in df.columns if name != text_col]
    words = F.col("words")
    shifted_words = [
        F.slice(words, n + 1, F.size(words)).alias(f"w{n}")
        for n in range(max(ngram_sizes))
    ]
    ngrams = with_columns_evaluated_once(
        df, words=split_words(F.lower(text_col), NON_ALPHANUMERIC_PATTERN)
    ).select(
        *other_cols, F.posexplode(F.arrays_zip(*shifted_words)).alias("place", "run")
    )
    stack_args = []
    for size in ngram_sizes:
        ngram = [F.col(f"run.w{offset}") for offset in range(size)]
        stack_args += [F.lit(size), F.when(ngram[-1].isNotNull(), F.xxhash64(*ngram))]
    return ngrams.select(
        *other_cols,
        "place",
        F.stack(F.lit(len(ngram_sizes)), *stack_args).alias("size", "hash"),
    )


def _count_diagonal_votes(texts: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Compute the vote count and matched word range per document, template and diagonal."""
    ngram_sizes = sorted({row.k for row in templates_df.select("k").collect()})
    template_ngrams = (
        _explode_ngram_hashes(templates_df.drop("label"), "wording", ngram_sizes)
        .filter(F.col("size") == F.col("k"))
        .select(
            "hash", "template", "k", "grams", "verbatim", F.col("place").alias("offset")
        )
    )
    return (
        _explode_ngram_hashes(texts, "text", ngram_sizes)
        .join(F.broadcast(template_ngrams), "hash")
        .withColumn("diagonal", F.col("place") - F.col("offset"))
        .groupBy("doc", "template", "grams", "verbatim", "diagonal")
        .agg(
            F.count("*").alias("votes"),
            F.min("place").alias("first_word"),
            F.max(F.col("place") + F.col("k")).alias("end_word"),
        )
    )


def _merge_diagonals(votes: DataFrame, settings: ScanSettings) -> DataFrame:
    """Merge nearby diagonals into bands and return the span of each band with enough votes."""
    is_verbatim = F.col("verbatim")
    diagonal_window = Window.partitionBy("doc", "template").orderBy("diagonal")
    exceeds_drift = (
        F.col("diagonal") - F.lag("diagonal").over(diagonal_window) > settings.max_drift
    )
    return (
        votes.filter(~is_verbatim | (F.col("votes") >= F.col("grams")))
        .withColumn("opens_band", is_verbatim | exceeds_drift)
        .withColumn("band", F.count_if("opens_band").over(diagonal_window))
        .groupBy("doc", "template", "grams", "band")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("first_word").alias("first_word"),
            F.max("end_word").alias("end_word"),
        )
        .filter(F.col("votes") >= settings.min_votes * F.col("grams"))
        .select("doc", "template", "first_word", "end_word")
    )


def _score_span(span: Column, words: Column) -> Column:
    """Convert a candidate span to a match struct with its similarity to the template."""
    span_words = F.slice(
        words, span["first_word"] + 1, span["end_word"] - span["first_word"]
    )

    def distinct_bigrams(text: Column) -> Column:
        return F.array_distinct(
            let(F.split(text, " "), lambda tokens: word_ngrams(tokens, 2))
        )

    def dice_coefficient(bigram_sets: Column) -> Column:
        return (
            2
            * F.size(F.array_intersect(bigram_sets[0], bigram_sets[1]))
            / F.size(F.flatten(bigram_sets))
        )

    def compute_similarity(text: Column) -> Column:
        return (
            F.when(text == span["wording"], 1.0)
            .when(span["verbatim"], 0.0)
            .otherwise(
                let(
                    F.array(distinct_bigrams(text), distinct_bigrams(span["wording"])),
                    dice_coefficient,
                )
            )
        )

    similarity = let(ascii_lower(F.concat_ws(" ", span_words)), compute_similarity)
    return span.withField("similarity", similarity).dropFields("wording")


def _suppress_overlapping_matches(matches: Column) -> Column:
    """Drop matches that are more than half covered by a higher-scoring, non-verbatim match."""

    def suppresses(other: Column, match: Column) -> Column:
        overlap = F.least(other["end_word"], match["end_word"]) - F.greatest(
            other["first_word"], match["first_word"]
        )
        covers_majority = 2 * overlap > match["end_word"] - match["first_word"]
        return (
            ~other["verbatim"]
            & (other["similarity"] > match["similarity"])
            & covers_majority
        )

    def should_keep(match: Column) -> Column:
        return (match["similarity"] == 1) | ~F.exists(
            matches, lambda other: suppresses(other, match)
        )

    return F.transform(
        F.filter(matches, should_keep), lambda match: match.dropFields("verbatim")
    )
