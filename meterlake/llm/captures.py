"""Group related WARC request, response and metadata records into captures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.frames import wrap_row_in_struct, checkpoint_and_release

RESPONSE_TYPES = ("response", "revisit", "resource")


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture: capture_id, ``response``, ``requests`` and ``metadata``.

    The last two are arrays, and each record is a struct of all input columns. ``records`` is
    scanned several times, so it is best materialised first. Two records are linked if either
    references the other in ``concurrent_to``, even across files; metadata may also link to the
    request. Revisit and resource records count as responses. A request or metadata record with no
    linked response produces a capture with a null response.

    Records are deduplicated by id. Those with a null id or another type, such as warcinfo, are
    dropped. Links are resolved on ids alone, and payloads are shuffled once.
    """
    records = records.dropna(subset="record_id")
    references = records.select("record_id", F.explode("concurrent_to").alias("other"))
    links = references.union(references.select("other", "record_id"))

    def get_records_by_type(*types: str) -> DataFrame:
        filtered = records.filter(F.col("record_type").isin(*types))
        return wrap_row_in_struct(
            filtered, record_id=F.col("record_id")
        ).dropDuplicates(["record_id"])

    def assign_capture_ids(df: DataFrame, capture_lookup: DataFrame) -> DataFrame:
        """Assign each record the capture ids of its linked records, falling back to its own id."""
        linked_captures = (
            links.join(capture_lookup, "other")
            .select("record_id", "capture_id")
            .distinct()
        )
        joined = df.join(linked_captures, "record_id", "left")
        return checkpoint_and_release(
            joined.withColumn("capture_id", F.coalesce("capture_id", "record_id"))
        )

    def collect_records(record_type: str) -> Column:
        record = F.when(F.col("row.record_type") == record_type, F.col("row"))
        return F.array_sort(F.collect_list(record), _compare_record_ids)

    def build_capture_lookup(df: DataFrame) -> DataFrame:
        return df.select(F.col("record_id").alias("other"), "capture_id")

    responses = get_records_by_type(*RESPONSE_TYPES).withColumn(
        "capture_id", F.col("record_id")
    )
    requests = assign_capture_ids(
        get_records_by_type("request"), build_capture_lookup(responses)
    )
    metadata = assign_capture_ids(
        get_records_by_type("metadata"),
        build_capture_lookup(responses).union(build_capture_lookup(requests)),
    )
    related_records = (
        requests.unionByName(metadata)
        .groupBy("capture_id")
        .agg(
            collect_records("request").alias("requests"),
            collect_records("metadata").alias("metadata"),
        )
    )
    return responses.join(related_records, "capture_id", "full").select(
        "capture_id",
        F.col("row").alias("response"),
        *(F.coalesce(name, F.array()).alias(name) for name in ("requests", "metadata")),
    )


def get_metadata_field(block: Column, name: str) -> Column:
    """Return the first value for ``name`` in a block of ``name: value`` lines, or null."""
    pattern = F.lit(rf"(?im)^\Q{name}\E:[ \t]*([^\r\n]*)")
    return F.get(F.regexp_extract_all(block.cast("string"), pattern, 1), 0)


def _compare_record_ids(record: Column, other: Column) -> Column:
    left_id = record["record_id"]
    right_id = other["record_id"]
    return (left_id > right_id).cast("int") - (left_id < right_id).cast("int")
