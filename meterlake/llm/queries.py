"""Predefined corpus queries. Each applies one operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm import chat_template, curriculum, toxicity
from meterlake.llm.captures import assemble_captures, get_metadata_field
from meterlake.llm.decontamination import find_contamination
from meterlake.llm.expressions import word_count
from meterlake.llm.frames import checkpoint_and_release
from meterlake.llm.host_quality import evaluate_document_quality
from meterlake.llm.license_templates import FAMILY_NAMES
from meterlake.llm.licenses import scan_licenses
from meterlake.llm.line_dedup import remove_repeated_lines
from meterlake.llm.main_text import extract_main_text, train_tree
from meterlake.llm.near_dedup import find_near_duplicate_groups
from meterlake.llm.page_layouts import generate_labelled_pages
from meterlake.llm.reply_trees import build_conversation_paths
from meterlake.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from meterlake.llm.warc_reader import read_records
from meterlake.llm.warc_writer import sha1_to_base32
from meterlake.operators.ordering import with_row_number

# Source weights at the start and end of training, with means of 5, 2 and 1. Low-weight sources
# get a larger share late in training.
SOURCE_CURVES = ((7.0, 3.0), (2.0, 2.0), (0.25, 1.75))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that duplicate an earlier line in the corpus."""
    return remove_repeated_lines(
        DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    ).select(
        "row.doc_id",
        "text",
        F.size("removed_lines").cast("bigint").alias("n_removed"),
        "removed_lines",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from the training split."""
    docs = DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    return toxicity.score_documents(
        docs, learn_toxicity_lexicon(spark, data_dir)
    ).select(
        "row.doc_id",
        is_held_out(F.col("row.doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.array_join("terms", ",").alias("terms"),
    )


def learn_toxicity_lexicon(spark: SparkSession, data_dir: str) -> toxicity.Lexicon:
    """Learn a toxicity lexicon from a data directory, excluding held-out labels."""
    train_labels = LABELS.read(spark, data_dir).filter(~is_held_out(F.col("doc_id")))
    return toxicity.learn_lexicon(DOCUMENTS.read(spark, data_dir), train_labels)


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% split held out for evaluation."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def host_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it and its host pass the quality rules."""
    return evaluate_document_quality(DOCUMENTS.read(spark, data_dir))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, adverts and comments."""
    texts = extract_main_text(
        PAGES.read(spark, data_dir), train_tree(generate_labelled_pages(spark))
    )
    return texts.select(
        "row.page_id",
        "row.url",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Round-trip conversations through the chat template and hash the turns and loss-span text."""
    text = F.col("text")
    parsed = chat_template.format_paths(build_conversation_paths(turns)).select(
        F.col("tree_id").alias("conv_id"),
        chat_template.parse_turns(text).alias("turns"),
        F.concat_ws(
            "", chat_template.extract_loss_span_texts(text, F.col("loss_spans"))
        ).alias("trained"),
        F.length(text).cast("bigint").alias("formatted_chars"),
    )
    newline = F.lit("\n")
    lines = F.transform(
        "turns", lambda turn: F.concat(turn["role"], newline, turn["text"], newline)
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def read_archived_pages(
    spark: SparkSession, path: str, id_field: str = "page-id"
) -> DataFrame:
    """Read a WARC directory and return each page's payload size, digest and revisit target.

    The page id comes from the capture's metadata. Sizes and digests are computed from the bytes
    actually read; a revisit record uses the payload of the response it refers to.
    """
    page_id = get_metadata_field(F.col("payload"), id_field).try_cast("bigint")
    records = read_records(spark, path).select(
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        F.when(F.col("record_type") == "metadata", page_id).alias("page"),
        F.octet_length("payload").cast("bigint").alias("bytes"),
        F.when(
            F.col("record_type") == "response", sha1_to_base32(F.sha1("payload"))
        ).alias("digest"),
    )
    pages = checkpoint_and_release(
        assemble_captures(checkpoint_and_release(records))
        .dropna(subset="response")
        .select(
            "capture_id",
            F.array_min("metadata.page").alias("page_id"),
            "response.record_type",
            "response.refers_to",
            "response.bytes",
            "response.digest",
            (F.size("requests") + F.size("metadata") + 1).alias("n_records"),
        )
    )
    join_condition = F.coalesce("page.refers_to", "page.capture_id") == F.col(
        "holder.capture_id"
    )
    return (
        pages.alias("page")
        .join(pages.alias("holder"), join_condition, "left")
        .select(
            "page.page_id",
            F.col("holder.bytes").alias("payload_bytes"),
            F.col("holder.digest").alias("payload_digest"),
            "page.record_type",
            F.when(F.isnotnull("page.refers_to"), F.col("holder.page_id")).alias(
                "refers_to"
            ),
            "page.n_records",
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's benchmark overlap: word count, offsets and matched test items."""
    contamination = find_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.get("spans", 0)["start"].alias("first_char"),
        F.array_max(F.col("spans.end")).alias("end_char"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the canonical document."""
    return find_near_duplicate_groups(DOCUMENTS.read(spark, data_dir))


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate license family mentions in each document and list all licenses it names or quotes."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    matches = F.col("matches")
    families = F.col("families")
    scanned = scan_licenses(DOCUMENTS.read(spark, data_dir)).withColumn(
        "families",
        F.filter(matches, lambda match: match["template"] < len(FAMILY_NAMES)),
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(families).cast("bigint").alias("n_base"),
        F.array_min(families["first_word"]).cast("bigint").alias("first_word"),
        F.array_max(families["first_word"]).cast("bigint").alias("last_word"),
        format_labels(families).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["similarity"]), F.lit(0.0)).alias("score"),
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's allocated word count and its first and last training step."""
    docs = DOCUMENTS.read(spark, data_dir).withColumn(
        "row_id", F.monotonically_increasing_id()
    )
    doc_sizes = checkpoint_and_release(
        docs.select("row_id", "doc_id", "source", word_count("text").alias("size"))
    )
    schedules = curriculum.assign_schedules_round_robin(doc_sizes, SOURCE_CURVES)
    allocation = checkpoint_and_release(
        curriculum.allocate_documents(doc_sizes, "size", schedules)
    )
    steps = with_row_number(
        checkpoint_and_release(curriculum.build_training_order(allocation)),
        "step",
        first=0,
    )
    doc_usage = steps.groupBy("row_id").agg(
        F.sum("size").alias("taken"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
    )
    return (
        allocation.select("row.row_id", "row.doc_id", "size", "source_size", "target")
        .join(doc_usage, "row_id", "left")
        .fillna({"taken": 0})
        .drop("row_id")
    )
