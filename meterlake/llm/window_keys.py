"""Blocking keys for matching lines by edit similarity, using only built-in Spark functions.

With n-grams of n words, one edit changes at most n of a line's n-grams, however it shifts the rest.
If all lines rank their n-grams in the same order, only changed n-grams can precede the first one
that two similar lines share. Each line therefore uses as keys one more n-gram than its edits can
change (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006).
The rarest n-grams rank first so that common phrases do not put unrelated lines in the same bucket.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.frames import store
from meterlake.session import unless_set

# Each n-gram is packed into one long for the shuffle: 24 bits of its hash, then its line's tag.
# The tag holds 30 bits of the line id, then the number of shared n-grams the line requires.
_TAG = 2**40 - 1
_NEEDED = 2**10 - 1
# Approximate number of n-grams sorted per batch.
_BATCH = 50_000
# Sort-based aggregation is faster here and keeps only one batch in memory per task.
_GATHER_BY_SORTING = {"spark.sql.execution.useObjectHashAggregateExec": "false"}
# An n-gram seen at least _SIGHTINGS times in a 1-in-_STRIDE sample would skew a single batch.
_SIGHTINGS = 8
_STRIDE = 2_003


def filter_candidate_lines(
    lines: DataFrame, ngram_size: int, min_percent: int
) -> DataFrame:
    """Return lines with enough shared n-grams to have a similar line, plus a few false positives.

    ``lines`` must have distinct rows with an ``id``, a ``line`` (an array of word hashes) and its
    ``length``. It is scanned several times, so it should be materialized.

    Hash and tag collisions only increase a line's shared n-gram count, so there are no false
    negatives.
    """
    num_batches = (lines.agg(F.sum("length")).first()[0] or 0) // _BATCH + 1
    min_shared = F.least(
        F.greatest(_min_shared_ngrams(ngram_size, min_percent), F.lit(1)),
        F.lit(_NEEDED),
    )
    tagged_lines = lines.withColumn(
        "tag", F.col("id").bitwiseAND(_TAG - _NEEDED) + min_shared
    )
    tag = F.col("number")
    shared_ngrams = _find_shared_ngrams(tagged_lines, ngram_size, num_batches)
    with unless_set(lines.sparkSession, _GATHER_BY_SORTING):
        candidate_tags = store(
            _sort_within_batches(
                shared_ngrams, F.col("tag"), F.hash("tag"), num_batches
            )
            .filter(
                ~_number_at_offset(-1).eqNullSafe(tag)
                & (_number_at_offset(tag.bitwiseAND(_NEEDED) - 1) == tag)
            )
            .select(tag.alias("tag"))
        )
    return store(
        tagged_lines.join(candidate_tags.hint("shuffle_hash"), "tag", "semi").select(
            *lines.columns
        )
    )


def bucket_by_rarest_ngrams(
    lines: DataFrame, ngram_size: int, min_percent: int
) -> DataFrame:
    """Return (id, bucket) rows such that similar lines with a common n-gram share a bucket.

    ``lines`` is the output of :func:`filter_candidate_lines`. N-grams that occur in exactly the
    same lines rank consecutively and form one bucket, so a shared passage of any length needs only
    one key. Any one of those n-grams can serve as the join key for the bucket's lines.
    """
    ngrams = _explode_ngrams(lines, ngram_size).select("id", "length", "window")
    min_id = F.min("id")
    max_id = F.max("id")
    count = F.count("*")
    id_halves = F.shiftright("id", 32), F.shiftright(F.shiftleft("id", 32), 32)
    line_ids_hash = F.xxhash64(min_id, max_id, *map(F.sum, id_halves), count)
    buckets = store(
        ngrams.groupBy("window")
        .agg(
            count.alias("count"),
            F.when(min_id != max_id, line_ids_hash).alias("bucket"),
        )
        .filter("bucket IS NOT NULL")
        .groupBy("count", "bucket")
        .agg(F.min("window").alias("window"), count.alias("windows"))
    )
    # Rank by descending frequency so that n-grams unique to one line do not affect the ranks.
    frequency_window = Window.partitionBy("id").orderBy(F.desc("count"), "bucket")
    cumulative_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return store(
        ngrams.join(buckets.hint("shuffle_hash"), "window")
        .withColumn("last_rank", F.sum("windows").over(cumulative_window))
        .filter(F.col("last_rank") >= _min_shared_ngrams(ngram_size, min_percent))
        .select("id", "bucket")
        .distinct()
    )


def _find_shared_ngrams(
    lines: DataFrame, ngram_size: int, num_batches: int
) -> DataFrame:
    """Return a line's ``tag`` once for each of its n-grams that also occurs elsewhere.

    Identical n-grams go to the same batch. Frequent n-grams are already known to be shared, so they
    are batched by line instead to avoid skew, and marked with a sentinel hash of 0.
    """
    frequent_ngrams = F.broadcast(
        _find_frequent_ngrams(lines, ngram_size).withColumn("common", F.lit(True))
    )
    ngrams = _explode_ngrams(lines, ngram_size).join(frequent_ngrams, "window", "left")
    is_rare = F.isnull("common")
    number = F.col("number")
    packed = (
        F.when(is_rare, F.col("window").bitwiseAND(~_TAG))
        .otherwise(0)
        .bitwiseOR(F.col("tag"))
    )
    batch_key = F.when(is_rare, F.col("window")).otherwise(F.xxhash64("tag"))
    matches_prev, matches_next = (
        _number_at_offset(offset).bitwiseXOR(number).bitwiseAND(~_TAG) == 0
        for offset in (-1, 1)
    )
    return (
        _sort_within_batches(ngrams, packed, batch_key, num_batches)
        .filter(matches_prev | matches_next | (number.bitwiseAND(~_TAG) == 0))
        .select(number.bitwiseAND(_TAG).alias("tag"))
    )


def _find_frequent_ngrams(lines: DataFrame, ngram_size: int) -> DataFrame:
    """Sample for n-grams that would skew a batch. Missing one affects balance, not correctness."""
    first_start = F.pmod("id", F.lit(_STRIDE)).cast("int")
    last_start = F.col("length") - ngram_size
    return store(
        lines.filter(first_start <= last_start)
        .withColumn(
            "start", F.explode(F.sequence(first_start, last_start, F.lit(_STRIDE)))
        )
        .groupBy(_ngram_hash(ngram_size).alias("window"))
        .count()
        .filter(F.col("count") >= _SIGHTINGS)
        .select("window")
    )


def _sort_within_batches(
    rows: DataFrame, number: Column, key: Column, num_batches: int
) -> DataFrame:
    """Batch by ``key`` and return each ``number`` with its index (``place``) in sorted ``numbers``.

    Each task shuffles its part of a batch as one array, which is far cheaper than a row per number.
    """
    return (
        rows.select(
            F.pmod(key, F.lit(num_batches)).alias("batch"), number.alias("number")
        )
        .groupBy("batch")
        .agg(F.sort_array(F.collect_list("number")).alias("numbers"))
        .select("numbers", F.posexplode("numbers").alias("place", "number"))
    )


def _number_at_offset(offset: Column | int) -> Column:
    """Return the number at ``offset`` from the current row in its batch, or null if out of bounds."""
    return F.get("numbers", (F.col("place") + offset).cast("int"))


def _explode_ngrams(lines: DataFrame, ngram_size: int) -> DataFrame:
    """Explode each line into one row per word n-gram, with the n-gram's hash as ``window``."""
    return (
        lines.select("*", F.posexplode("line").alias("start", "word"))
        .filter(F.col("start") + ngram_size <= F.col("length"))
        .withColumn("window", _ngram_hash(ngram_size))
    )


def _ngram_hash(ngram_size: int) -> Column:
    return F.xxhash64(
        *(F.get("line", F.col("start") + offset) for offset in range(ngram_size))
    )


def _min_shared_ngrams(ngram_size: int, min_percent: int) -> Column:
    """Return the minimum number of n-grams a line of this ``length`` shares with a similar line."""
    return (
        F.col("length")
        - (ngram_size - 1)
        - _max_unshared_ngrams(ngram_size, min_percent)
    )


def _max_unshared_ngrams(ngram_size: int, min_percent: int) -> Column:
    """Return the maximum number of n-grams in a line of this ``length`` that a similar line lacks.

    A longer matching line allows more edits, but has at least as many extra n-grams as those edits
    can change.
    """
    return F.floor(
        F.col("length").cast("bigint") * ngram_size * (100 - min_percent) / 100
    )
