"""Detect benchmark contamination in a corpus by n-gram matching.

The word n-grams of all benchmark items are loaded into an Aho-Corasick automaton, which scans each
normalised text once regardless of the number of items. Normalisation lowercases A-Z and keeps only
words: runs of ASCII letters, digits and non-ASCII characters. Document text is never shuffled.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions import with_columns_evaluated_once
from meterlake.functions.text import ascii_lower
from meterlake.llm.expressions import (
    NON_ALPHANUMERIC_PATTERN,
    sanitize_utf8,
    or_empty,
    split_words,
    word_ngrams,
)
from meterlake.llm.frames import (
    document_key,
    wrap_row_in_struct,
    checkpoint_and_release,
)

_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else 32 for byte in range(256)
).lower()
_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_SCAN_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(pa.struct(dict.fromkeys(_SPAN_FIELDS, pa.int64()))),
        "item_ids": pa.list_(pa.string()),
    }
)
_SPANS_SCHEMA = (
    f"array<struct<{', '.join(f'{name}: bigint' for name in _SPAN_FIELDS)}>>"
)
_SCAN_SCHEMA = (
    f"struct<n_words: bigint, spans: {_SPANS_SCHEMA}, item_ids: array<string>>"
)


@dataclass(frozen=True)
class ContaminationSettings:
    """Settings for matching documents against benchmark items.

    Attributes:
        window_words: n-gram length in words. Shorter items are matched in full.
        fields: item columns to match independently, such as question and answer.
        automaton_bytes: approximate limit on n-gram text per automaton; memory use is about 50
            times this. Larger benchmarks are sharded across several automata, which takes one
            scan per shard and gives the same result.
    """

    window_words: int = 10
    fields: Sequence[str] = ("text",)
    automaton_bytes: int = 4 * 1024 * 1024


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Return doc_id, n_words, n_hit, item_ids and spans for each row of ``docs``.

    ``n_hit`` counts the words covered by any matching n-gram. ``spans`` lists the contiguous
    matches as zero-based, half-open ranges, both in words (first_word, end_word) and in code points
    of the original text (start, end). ``item_ids`` is a sorted array of distinct strings.

    Null text has no words. Items without words match nothing; items with a null id match but are
    omitted from ``item_ids``. Duplicate documents each produce a row. Other columns are ignored.
    """
    return _scan_documents(docs.select("doc_id", "text"), items, settings).select(
        "row.doc_id",
        "n_words",
        F.aggregate("spans", F.lit(0).cast("bigint"), _add_span_length).alias("n_hit"),
        "item_ids",
        "spans",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Drop the rows of ``docs`` that contain a benchmark n-gram, preserving all columns."""
    return (
        _scan_documents(docs, items, settings)
        .filter(F.size("spans") == 0)
        .select("row.*")
    )


def build_item_ngrams(items: DataFrame, settings: ContaminationSettings) -> DataFrame:
    """Return the distinct pairs of normalised n-gram (``window``) and ``item_id``."""
    texts = items.select(
        F.col("item_id").cast("string").alias("item_id"),
        F.explode(F.array(*map(or_empty, settings.fields))).alias("text"),
    )
    words = F.col("words")
    ngrams = F.when(
        F.size(words) < settings.window_words, F.array(F.concat_ws(" ", words))
    ).otherwise(word_ngrams(words, settings.window_words))
    return (
        with_columns_evaluated_once(
            texts, words=split_words(ascii_lower("text"), NON_ALPHANUMERIC_PATTERN)
        )
        .filter(F.size(words) > 0)
        .select(F.explode(ngrams).alias("window"), "item_id")
        .distinct()
    )


def _scan_documents(
    docs: DataFrame, items: DataFrame, settings: ContaminationSettings
) -> DataFrame:
    """Return each document as a ``row`` struct along with its n_words, spans and item_ids."""
    scans = _iter_scan_columns(
        checkpoint_and_release(build_item_ngrams(items, settings)), settings
    )
    scanned_docs = wrap_row_in_struct(
        docs, key=document_key(), scan=next(scans)
    ).select("row", "key", "scan.*")
    # Run each remaining automaton to completion before loading the next, keeping only its matches.
    shard_matches = [
        checkpoint_and_release(
            docs.select(document_key().alias("key"), scan.alias("more"))
            .filter(F.size("more.spans") > 0)
            .distinct()
        )
        for scan in scans
    ]
    if not shard_matches:
        return scanned_docs

    def union_shards(field: str) -> Column:
        shard_values = F.coalesce(F.flatten(F.col("more")[field]), F.array())
        return F.sort_array(F.array_distinct(F.concat(field, shard_values)))

    matches = (
        reduce(DataFrame.union, shard_matches)
        .groupBy("key")
        .agg(F.collect_list("more").alias("more"))
    )
    return scanned_docs.join(matches, "key", "left").withColumns(
        {
            "spans": F.aggregate(
                union_shards("spans"), F.array().cast(_SPANS_SCHEMA), _merge_span
            ),
            "item_ids": union_shards("item_ids"),
        }
    )


def _iter_scan_columns(
    ngrams: DataFrame, settings: ContaminationSettings
) -> Iterator[Column]:
    """Yield one ``text`` scan column per automaton, sizing the shards before collecting any."""
    row_bytes = F.octet_length(F.concat_ws(" ", "window", "item_id"))
    num_shards = math.ceil(
        (ngrams.agg(F.sum(row_bytes)).first()[0] or 1) / settings.automaton_bytes
    )
    for shard_id in range(num_shards):
        shard = ngrams.filter(
            F.pmod(F.xxhash64("window", "item_id"), F.lit(num_shards)) == shard_id
        )
        item_ids_by_ngram = defaultdict(list)
        for ngram, item_id in shard.collect():
            item_ids_by_ngram[ngram].append(item_id)
        yield _make_scan_udf(
            ngrams.sparkSession.sparkContext.broadcast(dict(item_ids_by_ngram))
        )(sanitize_utf8("text"))


def _make_scan_udf(broadcast_ngrams):
    @F.arrow_udf(_SCAN_SCHEMA)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _build_automaton(broadcast_ngrams.value)
        for texts in batches:
            yield pa.array(
                [_scan_text(text.as_py(), automaton) for text in texts],
                _SCAN_ARROW_TYPE,
            )

    # Prevent Spark from evaluating the UDF a second time when filtering on its result.
    return scan.asNondeterministic()


def _build_automaton(item_ids_by_ngram: dict[str, list]) -> ahocorasick.Automaton:
    """Build an automaton over UTF-8 n-grams, padded with spaces so that only whole words match."""
    automaton = ahocorasick.Automaton()
    for ngram, item_ids in item_ids_by_ngram.items():
        key = f" {ngram} ".encode().decode("latin-1")
        automaton.add_word(key, (ngram.count(" ") + 1, item_ids))
    automaton.make_automaton()
    return automaton


def _scan_text(text: str, automaton: ahocorasick.Automaton) -> tuple[int, list, list]:
    words = text.encode().translate(_BYTE_NORMALIZATION_TABLE).split()
    normalized = b" ".join([b"", *words, b""]).decode("latin-1")
    word_spans = []
    item_ids = set()
    prev_offset = 0
    end_word = 0
    for last_byte, (ngram_size, matched_ids) in (
        automaton.iter(normalized) if len(automaton) else ()
    ):
        end_word += normalized.count(" ", prev_offset, last_byte)
        prev_offset = last_byte
        first_word = end_word - ngram_size
        while word_spans and word_spans[-1][1] >= first_word:
            first_word = min(first_word, word_spans.pop()[0])
        word_spans.append((first_word, end_word))
        item_ids.update(matched_ids)
    return len(words), _with_offsets(text, word_spans), sorted(item_ids - {None})


def _with_offsets(text: str, word_spans: Iterable[tuple[int, int]]) -> list[tuple]:
    """Add offsets into the original text, relying on normalisation preserving word indices."""
    offsets = (
        [word.span() for word in _WORD_PATTERN.finditer(text)] if word_spans else []
    )
    return [
        (first, end, offsets[first][0], offsets[end - 1][1])
        for first, end in word_spans
    ]


def _add_span_length(count: Column, span: Column) -> Column:
    return count + span["end_word"] - span["first_word"]


def _merge_span(spans: Column, span: Column) -> Column:
    """Append the next span in start order, merging it with the last if overlapping or adjacent."""
    last = F.try_element_at(spans, F.lit(-1))
    merged = last
    for field in ("end_word", "end"):
        merged = merged.withField(field, F.greatest(last[field], span[field]))
    return F.when(
        last["end_word"] >= span["first_word"],
        F.array_append(F.slice(spans, 1, F.size(spans) - 1), merged),
    ).otherwise(F.array_append(spans, span))
