"""Tests for the corpus query CLI."""

from meterlake.llm.__main__ import main
from meterlake.llm.tables import DOCUMENTS


def test_writes_result_to_target_path(spark, sample_dir, tmp_path):
    target = str(tmp_path / "result")
    main(["license_mentions", "--data", sample_dir, "--target", target])
    assert (
        spark.read.parquet(target).count() == DOCUMENTS.read(spark, sample_dir).count()
    )
