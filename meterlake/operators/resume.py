"""Find the export rows left to scan when resuming an interrupted publish.

Rows are ordered by ``section`` and ``row_no``. A single pass counts the rows in each section
without parsing them. The counts map row positions to sections, so only the sections containing the
requested positions are sorted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators.cleansing import clean_fields, is_accepted
from meterlake.operators.ordering import (
    sort_and_checkpoint,
    with_row_number,
    with_running_total,
)
from meterlake.sources.scratch import materialize_with_metrics

# The scan size starts at this multiple of the send limit and grows by this factor per iteration.
_GROWTH_FACTOR = 3


class ExportIndex:
    """Index for looking up export rows by their 1-based position."""

    def __init__(self, export: DataFrame):
        self._export = export
        section_sizes = export.groupBy("section").agg(F.count("*").alias("size"))
        self._sections = with_running_total(
            sort_and_checkpoint(section_sizes, ["section"]), "end", F.col("size")
        )

    def rows_after(self, position: int) -> DataFrame:
        """Return all cleaned rows after ``position``, using a simple filter on the export."""
        first_row = self._numbered(position + 1, position + 1).first()
        if first_row is None:
            return clean_fields(self._export.limit(0))
        section = F.col("section")
        is_at_or_after = (section > first_row.section) | (
            F.col("row_no") >= first_row.row_no
        )
        return clean_fields(
            self._export.filter((section >= first_row.section) & is_at_or_after)
        )

    def rows_until_sent(self, position: int, max_sent: int) -> DataFrame:
        """Return the cleaned rows after ``position``, up to the ``max_sent``-th accepted row.

        Rejected rows are kept so that they can be counted. ``scanned`` is the row's position, and
        ``sent`` is the running count of accepted rows in the result. The scan range grows until it
        has enough accepted rows, so parsing cost scales with the limit rather than the export size.
        """
        scan_size = max_sent
        while True:
            scan_size *= _GROWTH_FACTOR
            batch, metrics = materialize_with_metrics(
                clean_fields(self._numbered(position + 1, position + scan_size)),
                rows=F.count("*"),
                accepted=F.count_if(is_accepted()),
            )
            if metrics["accepted"] >= max_sent or metrics["rows"] < scan_size:
                break
        accepted_flag = is_accepted().cast("int")
        with_sent_count = with_running_total(batch, "sent", accepted_flag)
        return with_sent_count.filter(F.col("sent") - accepted_flag < max_sent)

    def _numbered(self, first: int, last: int) -> DataFrame:
        """Return rows ``first`` through ``last`` in order, with their positions in ``scanned``."""
        section_start = F.col("end") - F.col("size") + 1
        overlapping = self._sections.filter(
            (section_start <= last) & (F.col("end") >= first)
        )
        min_section, max_section, start = overlapping.agg(
            F.min("section"), F.max("section"), F.min(section_start)
        ).first()
        rows = self._export.filter(F.col("section").between(min_section, max_section))
        numbered = with_row_number(
            sort_and_checkpoint(rows, ["section", "row_no"]), "scanned", start or 1
        )
        return numbered.filter(F.col("scanned").between(first, last))
