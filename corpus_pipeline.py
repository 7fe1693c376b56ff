"""Build a training mix from raw documents in five sequential stages.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's full output and
``sf_dir`` is the corpus table directory. All but the last preserve the columns of ``docs``.
Documents with null or empty text pass every filter, but have no words and are left out of the mix.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm import curriculum
from meterlake.llm.decontamination import drop_contaminated
from meterlake.llm.expressions import WORD_PATTERN, word_count
from meterlake.llm.frames import store
from meterlake.llm.line_dedup import remove_repeated_lines
from meterlake.llm.near_dedup import drop_near_duplicates
from meterlake.llm.queries import SOURCE_CURVES, learn_toxicity_lexicon
from meterlake.llm.tables import BENCHMARK, DOCUMENTS
from meterlake.llm.toxicity import drop_toxic


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, learn_toxicity_lexicon(spark, sf_dir))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated lines, recompute ``n_chars`` and drop documents that become blank."""
    has_removed_lines = F.size("removed_lines") > 0
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return (
        remove_repeated_lines(docs)
        .filter(~has_removed_lines | F.col("text").rlike(WORD_PATTERN))
        .select(
            F.when(has_removed_lines, updated_row).otherwise(F.col("row")).alias("row")
        )
        .select("row.*")
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item in ``sf_dir``."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def mixed_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training order: one row per document use, with ``epoch`` and ``position``."""
    schedules = curriculum.assign_schedules_round_robin(docs, SOURCE_CURVES)
    return curriculum.build_training_order(
        curriculum.allocate_documents(docs, word_count("text"), schedules)
    )


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("mixing", mixed_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``sf_dir``, writing intermediate results to shared storage as Parquet."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for stage_index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, store(docs) if stage_index else docs, sf_dir)
    return docs
