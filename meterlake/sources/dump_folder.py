"""Read the landing directory where collectors deliver their daily CSV dumps."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.session import get_core_count, get_shuffle_partitions, unless_set
from meterlake.sources import files

# The file ID comes from the parent directory (file_id=17) or the file name prefix (17-north.csv).
_FILE_ID_PATTERNS = (r"/file_id=(-?\d+)/[^/]*$", r"/(\d+)[-_.][^/]*$")


def tune_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Configure Spark to list and read many dumps per task. Do both inside the ``with`` block.

    By default, Spark starts one listing task per subdirectory and assumes a 4 MB file open cost,
    so task overhead exceeds the cost of reading small dumps. A task still reads at most
    ``spark.sql.files.maxPartitionBytes``, or a single larger file.
    """
    listing_tasks = max(get_core_count(spark), get_shuffle_partitions(spark))
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks,
        "spark.sql.files.openCostInBytes": "128k",
    }
    return unless_set(spark, settings)


def read_dump_files(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Recursively read files as rows of file_id (nullable), path, modified, line_count and content.

    Each file is read whole so its raw bytes can be validated, and must fit in a task's memory.
    Hidden and empty files are skipped.
    """
    files.require_exists(spark, dump_dir, "Folder of dumps")
    files_df = spark.read.load(dump_dir, "binaryFile", recursiveFileLookup=True)
    candidate_ids = [
        F.regexp_extract("path", pattern, 1).try_cast("bigint")
        for pattern in _FILE_ID_PATTERNS
    ]
    text = F.col("content").cast("string")
    line_count = F.regexp_count(text, F.lit("\n")) + (~text.endswith("\n")).cast(
        "bigint"
    )
    return files_df.select(
        F.coalesce(*candidate_ids).alias("file_id"),
        "path",
        F.col("modificationTime").alias("modified"),
        line_count.alias("line_count"),
        "content",
    )


def split_into_numbered_lines(files_df: DataFrame) -> DataFrame:
    """Explode files into rows of file_id, line_no and line_text, splitting on line feeds only."""
    lines = F.posexplode(
        F.split(F.make_valid_utf8(F.col("content").cast("string")), "\n")
    )
    return (
        files_df.select("file_id", "line_count", lines.alias("place", "line_text"))
        .filter(F.col("place") < F.col("line_count"))
        .select(
            "file_id", (F.col("place") + 1).cast("bigint").alias("line_no"), "line_text"
        )
    )
