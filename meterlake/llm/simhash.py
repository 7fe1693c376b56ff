"""SimHash line fingerprints and their pigeonhole keys, using only built-in Spark functions.

Each fingerprint bit is a majority vote over the word hashes (Charikar, 2002). The projection is
sparse: a word votes only on the 16 bits of one block, selected by its hash. Changing a word thus
leaves most blocks unchanged, whereas a dense projection would flip bits in every block of a short
line. Each combination of ``key_blocks`` blocks forms a key (Manku, Jain and Das Sarma, 2007), so by
the pigeonhole principle two fingerprints share a key if they differ in at most
``blocks - key_blocks`` bits or words. That key can miss the evidence threshold only for short lines.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Nine counters are packed into the 7-bit lanes of a long. The lowest counts words, the rest votes.
_LANE_BITS = 7
_LANES = sum(1 << _LANE_BITS * lane for lane in range(9))
_VOTE_LANES = _LANES - 1
# Maximum count a lane can hold. Longer lines get one fingerprint per section of this many words.
SECTION_WORDS = 2**_LANE_BITS - 1


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for SimHash fingerprints and bucket keys.

    Attributes:
        blocks: number of 16-bit blocks per fingerprint.
        key_blocks: number of blocks per key. The key space should exceed the number of distinct
            lines, so use 3 of 6 blocks for more than a few billion lines.
        voter_bytes: minimum word length in bytes. Shorter words are ignored because nearly all
            lines share them.
        telling_bytes: minimum length in bytes for a word to count twice as evidence.
        key_evidence: minimum weighted vote count per key; each of its blocks also needs at least
            one vote. Keys with fewer votes collide across unrelated lines.
    """

    blocks: int = 5
    key_blocks: int = 2
    voter_bytes: int = 4
    telling_bytes: int = 7
    key_evidence: int = 3


def compute_fingerprints(lines: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Replace ``words`` with one row per ``section``, holding ``blocks`` and per-block ``evidence``.

    The other columns must uniquely identify a line. Every line with a word has a section 0.
    """
    key_cols = lines.drop("words").columns
    word_bytes = F.octet_length("word")
    meets_min_length = word_bytes >= settings.voter_bytes
    word_hash = F.col("hash")
    word_votes = (
        lines.select(*key_cols, F.posexplode("words").alias("place", "word"))
        .filter(meets_min_length | (F.col("place") == 0))
        .withColumn("hash", F.xxhash64("word"))
        .select(
            *key_cols,
            F.expr(f"int(place div {SECTION_WORDS})").alias("section"),
            F.when(meets_min_length, F.pmod(word_hash, F.lit(settings.blocks)))
            .otherwise(-1)
            .alias("block"),
            word_hash.bitwiseAND(_VOTE_LANES).bitwiseOR(1).alias("low"),
            F.shiftright(word_hash, 1)
            .bitwiseAND(_VOTE_LANES)
            .bitwiseOR((word_bytes >= settings.telling_bytes).cast("bigint"))
            .alias("high"),
        )
    )
    vote_aggs = [
        F.sum(F.when(F.col("block") == block, F.col(half)).otherwise(0)).alias(
            f"{half}{block}"
        )
        for block in range(settings.blocks)
        for half in ("low", "high")
    ]
    blocks, evidence = [], []
    for block in range(settings.blocks):
        low = F.col(f"low{block}")
        high = F.col(f"high{block}")
        n_words = low.bitwiseAND(SECTION_WORDS)
        bits = _majority_bits(low, n_words) + F.shiftleft(
            _majority_bits(high, n_words), 9
        )
        blocks.append(bits.cast("int"))
        evidence.append((n_words + high.bitwiseAND(SECTION_WORDS)).cast("smallint"))
    vote_counts = word_votes.groupBy(*key_cols, "section").agg(*vote_aggs)
    return vote_counts.select(
        *key_cols,
        "section",
        F.array(*blocks).alias("blocks"),
        F.array(*evidence).alias("evidence"),
    )


def with_pigeonhole_keys(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Emit a row with a ``bucket`` key per fingerprint and block combination with enough evidence."""
    # Inlining all keys in one expression generates a method too large for the JVM to compile.
    block_combos = [
        list(combo)
        for combo in combinations(range(settings.blocks), settings.key_blocks)
    ]
    block_indices = [F.get("chosen", i) for i in range(settings.key_blocks)]
    evidence = [F.get("evidence", block) for block in block_indices]
    return (
        fingerprints.select(
            "*", F.posexplode(F.lit(block_combos)).alias("choice", "chosen")
        )
        .filter(reduce(and_, [votes > 0 for votes in evidence]))
        .filter(reduce(add, evidence) >= settings.key_evidence)
        .withColumn(
            "bucket",
            F.xxhash64("choice", *(F.get("blocks", block) for block in block_indices)),
        )
    )


def _majority_bits(packed_counts: Column, n_words: Column) -> Column:
    """Return the majority bits of the eight vote lanes, packed into nine bits. A hash breaks ties."""
    tie_breakers = F.when(
        n_words % 2 == 0, F.xxhash64(packed_counts).bitwiseAND(_LANES)
    ).otherwise(0)
    # Bias each lane so that it carries into its top bit exactly when it has a majority.
    bias = (SECTION_WORDS // 2 - F.shiftright(n_words, 1)) * _LANES
    majority = F.shiftright(
        packed_counts + tie_breakers + bias, _LANE_BITS - 1
    ).bitwiseAND(_VOTE_LANES)
    # Modulo 2^9 - 1 maps bits that are seven apart to distinct positions.
    return majority % 511
