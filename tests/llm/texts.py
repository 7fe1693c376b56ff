"""Synthetic text and document generators for the corpus tests."""

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

# Names that the operators use internally for intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "id row doc key words lines line place hash size order slice found scan score host spans "
    "blocks bucket component signature matches node original sha1"
).split()


def words(count: int, seed: int | str) -> list[str]:
    """Generate random words of five to nine lowercase letters."""
    rng = random.Random(seed)
    lengths = (rng.randint(5, 9) for _ in range(count))
    return [
        "".join(rng.choices(string.ascii_lowercase, k=length)) for length in lengths
    ]


def prose(count: int, seed: int | str) -> str:
    return " ".join(words(count, seed))


def replace_words(text: str, *positions: int, seed: int | str = "edit") -> str:
    """Replace the words at the given positions with random words."""
    tokens = text.split(" ")
    for position in positions:
        tokens[position] = words(1, f"{seed} {position}")[0]
    return " ".join(tokens)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a two-partition DataFrame of (doc_id, text) rows with conflicting columns added."""
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows).repartition(2)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )
