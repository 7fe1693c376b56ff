"""Corpus-wide removal of exact and near-duplicate lines.

Lines are normalised to lowercase words and exact duplicates are merged. Distinct lines that share a
blocking key are linked if their edit similarity meets the threshold, and every such pair is
guaranteed to share a key. Only the first occurrence in each connected component is kept. Lines are
stored once, as word hashes, and most steps carry only their ids.

Blocking keys are word n-grams, and their number grows with the edits allowed. One edit can change
every n-gram of a short line, so short lines also get a key for each position where a word could be
substituted or inserted.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions import with_columns_evaluated_once
from meterlake.llm import buckets, window_keys
from meterlake.llm.components import (
    compose_labels,
    connected_components,
    with_component_labels,
)
from meterlake.llm.expressions import index_range, let, or_empty, total
from meterlake.llm.frames import (
    document_key,
    wrap_row_in_struct,
    checkpoint_and_release,
    short_lived_store,
    store,
)
from meterlake.session import get_shuffle_partitions

# Latin-1 except letters, digits and space, plus Unicode punctuation, symbols and CJK punctuation.
_SEPARATOR = r"[{}\u2000-\u2bff\u3000-\u303f]".format(
    "".join(
        f"\\x{code:02x}"
        for code in range(256)
        if not (chr(code).isalnum() or code == 0x20)
    )
)
# Fixed weight added to each line's word count, which bounds the number of lines per tile.
_LINE_OVERHEAD = 30
_PIECE = 256
# Leader clustering of lines unresolved by pivots: leaders per line length in each shard, and the
# approximate number of lines per shard.
_LEADERS = 4
_LINES_PER_ELECTION = 5_000


@dataclass(frozen=True)
class LineDedupSettings:
    """Settings for detecting duplicate lines.

    Attributes:
        min_percent: minimum edit similarity, as a percentage. Similarity is 1 - (word-level
            Levenshtein distance / word count of the longer line).
        short_words: lines with at most this many words also get short-line blocking keys.
        tile_words: approximate number of words on each side of a tile.
    """

    min_percent: int = 80
    short_words: int = 11
    tile_words: int = 20_000


def remove_repeated_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Return the original ``row``, deduplicated ``text`` and ``removed_lines`` for each input row.

    Lines are split on line feeds and numbered from 0. Each duplicate group keeps its first line,
    ordered by doc_id (nulls last) and then line number. Retained lines are unchanged, and lines
    with no words are always kept. Null text stays null; text that loses every line becomes empty.
    Rows with the same id and text are treated as one document and get the same result.

    Equality is hash-based, using 64 bits for lines and 20 bits for words.
    """
    removed_lines = (
        find_repeated_lines(docs, settings)
        .groupBy("place.doc")
        .agg(F.sort_array(F.collect_list("place.line_no")).alias("removed_lines"))
    )

    def rebuild_text(lines: Column) -> Column:
        retained_indices = F.array_except(index_range(F.size(lines)), "removed_lines")
        return F.concat_ws(
            "\n", F.transform(retained_indices, lambda index: lines[index])
        )

    text = F.when(F.isnull("removed_lines"), F.col("row.text")).otherwise(
        let(F.split("row.text", "\n"), rebuild_text)
    )
    joined = wrap_row_in_struct(docs, doc=document_key()).join(
        checkpoint_and_release(removed_lines).hint("shuffle_hash"), "doc", "left"
    )
    return joined.select(
        "row",
        text.alias("text"),
        F.coalesce("removed_lines", F.array()).alias("removed_lines"),
    )


def find_repeated_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Return each duplicate line's ``place`` (doc, line_no) and its group's ``first`` occurrence."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    lines = texts.select(
        "doc_id",
        "text_hash",
        F.posexplode(F.split("text", "\n")).alias("line_no", "words"),
    )
    tokenized_lines = with_columns_evaluated_once(
        lines, words=normalize_words(F.col("words"))
    )
    with short_lived_store(docs.sparkSession) as materialize:
        stored = materialize(
            _distinct_lines_and_occurrences(tokenized_lines.filter(F.size("words") > 0))
        )
        all_occurrences = stored.filter(F.isnotnull("line_no"))
        distinct_lines = stored.filter(F.isnotnull("length")).select(
            "id", "line", "length"
        )
        blocking_keys, keyed_lines = _build_candidate_buckets(distinct_lines, settings)
        members = buckets.with_pivots(blocking_keys)

        # Most lines are unique and have no near-duplicate candidates, so filter them out early.
        candidate_ids = materialize(
            members.select(F.explode(F.array("id", "pivot")).alias("id")).distinct()
        )
        duplicate_ids = (
            all_occurrences.groupBy("id")
            .count()
            .filter(F.col("count") > 1)
            .select("id")
        )
        location = F.struct(
            document_key(F.col("text_hash")).alias("doc"), "line_no"
        ).alias("place")
        relevant_ids = duplicate_ids.union(candidate_ids).hint("shuffle_hash")
        occurrences = checkpoint_and_release(
            all_occurrences.join(relevant_ids, "id", "semi").select("id", location)
        )
        candidate_lines = _fetch_candidate_lines(candidate_ids, keyed_lines)
    labels = _cluster_lines(members, candidate_lines, settings)
    labelled = checkpoint_and_release(
        with_component_labels(occurrences.distinct(), labels)
    )
    first_occurrences = checkpoint_and_release(
        labelled.groupBy("component").agg(F.min("place").alias("first"))
    )
    duplicates = labelled.join(first_occurrences, "component").filter(
        F.col("place") != F.col("first")
    )
    return duplicates.select("place", "first")


def normalize_words(line: Column) -> Column:
    """Split a line into lowercase words, dropping punctuation and symbols."""
    # split recompiles its pattern for every row unless the pattern is a single literal character.
    space_delimited = F.regexp_replace(F.lower(or_empty(line)), _SEPARATOR, " ")
    return F.array_remove(F.split(space_delimited, " "), "")


def encode_words_as_symbols(words: Column) -> Column:
    """Encode each word as one character so that Levenshtein distance counts word edits.

    Each word is hashed to one of the million or so code points above the Basic Multilingual Plane.
    """
    return _hashes_to_symbols(F.transform(words, _word_hash))


def _word_hash(word: Column) -> Column:
    return F.xxhash64(word).bitwiseAND(2**31 - 1).cast("int")


def _hashes_to_symbols(hashes: Column) -> Column:
    def to_hex_code_point(word: Column) -> Column:
        return F.lpad(F.hex(word % 0x100000 + 0x10000), 8, "0")

    return F.decode(
        F.unhex(F.concat_ws("", F.transform(hashes, to_hex_code_point))), "UTF-32"
    )


def similar(line: Column, other: Column, min_percent: int) -> Column:
    """Check whether two symbol-encoded lines meet the edit similarity threshold.

    Levenshtein distance takes quadratic time. Long lines are first compared chunk by chunk, which
    gives an upper bound, and are compared in full only if that bound exceeds the edits allowed.
    """
    max_length = F.greatest(F.length(line), F.length(other))
    max_edits = F.floor(max_length.cast("bigint") * (100 - min_percent) / 100).cast(
        "int"
    )

    def chunk_distance(left: Column, right: Column) -> Column:
        edits = F.levenshtein(or_empty(left), or_empty(right))
        return F.when(left == right, 0).otherwise(edits)

    chunks = [
        F.regexp_extract_all(text, F.lit(f".{{1,{_PIECE}}}"), 0)
        for text in (line, other)
    ]
    is_similar_by_chunks = (max_length > _PIECE) & (
        total(F.zip_with(*chunks, chunk_distance)) <= max_edits
    )
    return (
        F.when(F.abs(F.length(line) - F.length(other)) > max_edits, False)
        .when(is_similar_by_chunks, True)
        .otherwise(F.call_function("levenshtein", line, other, max_edits) >= 0)
    )


def _distinct_lines_and_occurrences(words: DataFrame) -> DataFrame:
    """Return a row (id, line, length) per distinct line and a row (id, location) per occurrence.

    Both are produced in one pass, so texts are split once and duplicate lines are stored once.
    """
    hashed = with_columns_evaluated_once(
        words, id=F.xxhash64("words"), words=F.transform("words", _word_hash)
    )
    is_occurrence = F.col("is_place")
    location_cols = [
        F.when(is_occurrence, F.col(name)).alias(name)
        for name in words.drop("words").columns
    ]
    return (
        hashed.withColumn("is_place", F.explode(F.lit([False, True])))
        .select(
            "id", F.when(~is_occurrence, F.col("words")).alias("line"), *location_cols
        )
        .distinct()
        .withColumn("length", F.array_size("line"))
    )


def _build_candidate_buckets(
    lines: DataFrame, settings: LineDedupSettings
) -> tuple[DataFrame, DataFrame]:
    """Return bucket memberships (id, bucket) and the distinct lines they were derived from.

    Short lines get dedicated blocking keys, and n-gram keys cover all other similar pairs. A line
    with more non-overlapping n-grams than allowed edits always keeps one intact. The shortest lines
    bound the n-gram size; the pattern of allowed edits repeats every hundred words after that.
    """
    short_lines = checkpoint_and_release(
        lines.filter(F.col("length") <= settings.short_words)
    )
    short_line_keys = _build_short_line_buckets(short_lines, settings)
    edits_by_length = {
        length: max_edits
        for length in range(1, settings.short_words + 201)
        if (max_edits := length * (100 - settings.min_percent) // 100)
        > (1 if length <= settings.short_words else 0)
    }
    if not edits_by_length:
        return short_line_keys, short_lines
    ngram_size = min(
        length // (max_edits + 1) for length, max_edits in edits_by_length.items()
    )
    min_length = min(
        length - max_edits for length, max_edits in edits_by_length.items()
    )
    long_lines = lines.filter(F.col("length") >= min_length)
    candidate_lines = window_keys.filter_candidate_lines(
        long_lines, ngram_size, settings.min_percent
    )
    ngram_keys = window_keys.bucket_by_rarest_ngrams(
        candidate_lines, ngram_size, settings.min_percent
    )
    return short_line_keys.union(ngram_keys), short_lines.union(candidate_lines)


def _build_short_line_buckets(
    lines: DataFrame, settings: LineDedupSettings
) -> DataFrame:
    """Emit a ``bucket`` for each possible word substitution or insertion position in a short line.

    The key hashes the position with the words before and after it. All members of a bucket are
    within one edit of each other, so pivot comparisons resolve it regardless of its size.
    """
    words = F.col("line")
    position = F.col("place")
    num_replaced = F.col("covered")
    edited_length = F.size(words) + 1 - num_replaced
    prefix = F.slice(words, 1, position)
    suffix = F.slice(words, position + num_replaced + 1, F.size(words))
    return (
        lines.select("id", words, F.explode(F.lit([0, 1])).alias("covered"))
        .filter(
            (edited_length <= settings.short_words)
            & (edited_length * (100 - settings.min_percent) >= 100)
        )
        .withColumn("place", F.explode(index_range(edited_length)))
        .select("id", F.xxhash64(position, prefix, suffix).alias("bucket"))
    )


def _fetch_candidate_lines(candidate_ids: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the symbol-encoded ``line`` for each candidate ``id``."""
    candidate_lines = (
        lines.join(candidate_ids, "id", "semi").select("id", "line").distinct()
    )
    return checkpoint_and_release(
        candidate_lines.withColumn("line", _hashes_to_symbols(F.col("line")))
    )


def _cluster_lines(
    members: DataFrame, lines: DataFrame, settings: LineDedupSettings
) -> DataFrame:
    """Compute connected component labels for the candidate lines."""
    is_similar = similar(F.col("a.line"), F.col("b.line"), settings.min_percent)
    pairs = buckets.join_pair_attributes(buckets.build_pivot_pairs(members), lines)
    pivot_labels = connected_components(pairs.filter(is_similar))

    unresolved = store(
        buckets.find_unresolved_members(members, pivot_labels).join(lines, "id")
    )
    if unresolved.isEmpty():
        return pivot_labels
    leader_labels = connected_components(_find_leader_edges(unresolved, settings))
    relabelled = with_component_labels(
        unresolved.withColumnRenamed("component", "former"), leader_labels, "former"
    )
    tile_labels = connected_components(
        _find_tile_edges(relabelled.drop("former"), settings)
    )
    return compose_labels(
        pivot_labels, store(compose_labels(leader_labels, tile_labels))
    )


def _find_leader_edges(unresolved: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Link near-duplicates that do not match their pivot, using linear-time leader clustering.

    Within each pivot, line length and shard, the unassigned line with the most buckets becomes the
    leader and all similar lines are assigned to it. The next round repeats this for those left.
    """
    num_shards = F.ceil(F.count("*") / _LINES_PER_ELECTION).alias("shards")
    shard_window = Window.partitionBy("pivot", "length", "shard").orderBy(
        F.desc("shared"), "id"
    )
    running_window = shard_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    assignments = unresolved.join(
        store(unresolved.groupBy("pivot").agg(num_shards)), "pivot"
    ).withColumns(
        {
            "length": F.length("line"),
            "shard": F.pmod(F.xxhash64("id"), "shards"),
            "shared": F.size("buckets"),
            "other": F.lit(None).cast("bigint"),
        }
    )
    is_unassigned = F.isnull("other")
    leader = F.first(
        F.when(is_unassigned, F.struct("component", "line")), ignorenulls=True
    ).over(running_window)
    matches_leader = F.when(
        F.col("component") == F.col("leader.component"), True
    ).otherwise(similar(F.col("line"), F.col("leader.line"), settings.min_percent))
    assigned_component = F.when(~is_unassigned, F.col("other")).when(
        matches_leader, F.col("leader.component")
    )
    for _ in range(_LEADERS):
        assignments = assignments.withColumn("leader", leader).withColumn(
            "other", assigned_component
        )
    edges = with_columns_evaluated_once(
        assignments.select("component", "other"), other=F.col("other")
    )
    return edges.select(F.col("component").alias("id"), "other").distinct()


def _find_tile_edges(unresolved: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Return an edge for each pair of components with similar lines that share a bucket.

    Lines in a tile are grouped by component, and comparing two groups short-circuits at the first
    similar pair. Length and word overlap filters prune most pairs before computing edit distance.
    """
    length = F.length("line")
    lines_with_word_ids = store(
        unresolved.withColumn("words", _word_occurrence_ids(F.col("line")))
    )
    sides = buckets.assign_tiles(
        lines_with_word_ids, length + _LINE_OVERHEAD, settings.tile_words
    )
    component_lines = F.collect_list(
        F.struct(length.alias("length"), "buckets", "words", "line")
    )
    # Tiles are small but compute-heavy, so Spark must not coalesce their partitions.
    outside_groups, all_groups = (
        side.repartition(get_shuffle_partitions(unresolved.sparkSession), *buckets.TILE)
        .groupBy(*buckets.TILE, "component", "outside")
        .agg(
            F.struct("component", "outside", component_lines.alias("lines")).alias(name)
        )
        .select(*buckets.TILE, name)
        for side, name in zip(sides, "ab", strict=True)
    )

    def is_match(line: Column, other: Column) -> Column:
        min_overlap_scaled = (
            F.greatest(line["length"], other["length"]).cast("bigint")
            * settings.min_percent
        )
        min_length = F.least(line["length"], other["length"])
        return (
            F.when(min_length.cast("bigint") * 100 < min_overlap_scaled, False)
            .when(~F.arrays_overlap(line["buckets"], other["buckets"]), False)
            .when(
                _count_shared_words(line["words"], other["words"]) * 100
                < min_overlap_scaled,
                False,
            )
            .otherwise(similar(line["line"], other["line"], settings.min_percent))
        )

    should_compare = ~F.col("b.outside") | (F.col("a.component") > F.col("b.component"))
    has_match = F.exists(
        "a.lines", lambda left: F.exists("b.lines", lambda right: is_match(left, right))
    )
    return (
        outside_groups.join(all_groups.hint("merge"), buckets.TILE)
        .filter(F.when(should_compare, has_match))
        .select(F.col("a.component").alias("id"), F.col("b.component").alias("other"))
        .distinct()
    )


def _word_occurrence_ids(line: Column) -> Column:
    """Encode each (symbol, occurrence index) in a line as an id, so repeated words stay distinct."""

    def assign_occurrence_ids(codes: Column) -> Column:
        def ids_for_run(start: Column, end: Column) -> Column:
            return F.sequence(codes[start], codes[start] + (end - start - 1))

        def expand_runs(starts: Column) -> Column:
            ends = F.array_append(F.slice(starts, 2, F.size(starts)), F.size(codes))
            return F.flatten(F.zip_with(starts, ends, ids_for_run))

        indices = index_range(F.size(codes))
        return let(
            F.filter(indices, lambda i: ~codes[i].eqNullSafe(F.get(codes, i - 1))),
            expand_runs,
        )

    def encode_symbol(symbol: Column) -> Column:
        return F.shiftleft(F.ascii(symbol).cast("bigint"), 32)

    return let(
        F.sort_array(F.transform(F.split(line, ""), encode_symbol)),
        assign_occurrence_ids,
    )


def _count_shared_words(words: Column, other_words: Column) -> Column:
    """Count shared words, ignoring order. Each unshared word in the longer line costs an edit."""
    return F.size(F.array_intersect(words, other_words)).cast("bigint")
