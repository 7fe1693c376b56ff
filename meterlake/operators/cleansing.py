"""Parse CSV fields into readings and record a reason for each rejected row."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions import with_columns_evaluated_once, text
from meterlake.functions.energy import is_finite

# Case-insensitive placeholders that exports use for a missing meter value.
MISSING_VALUE_WORDS = ("", "null", "none", "nan", "na")
ACCEPTED_OUTCOME = "sent"

_MISSING_VALUE_PATTERN = rf"(?i)\A(?:{'|'.join(MISSING_VALUE_WORDS)})\z"


def clean_fields(raw_rows: DataFrame) -> DataFrame:
    """Parse ``id_text``, ``datetime_text`` and ``kwh_text``; other columns pass through.

    No rows are dropped. ``outcome`` is ``sent`` for accepted rows, otherwise the first validation
    failure. For accepted rows, ``lcl_id``, ``reading_datetime`` and ``kwh`` hold the reading.
    """
    text_cols = ("id_text", "datetime_text", "kwh_text")
    parsed = with_columns_evaluated_once(
        with_columns_evaluated_once(
            raw_rows, **{name: text.trimmed(name) for name in text_cols}
        ),
        number=text.decimal_number("kwh_text"),
        reading_datetime=text.export_time("datetime_text"),
    )
    kwh = F.col("number")
    outcome = (
        F.when(F.col("id_text") == "", "blank_id")
        .when(F.col("datetime_text") == "", "blank_time")
        .when(
            kwh.isNull() & F.col("kwh_text").rlike(_MISSING_VALUE_PATTERN),
            "missing_kwh",
        )
        .when(kwh.isNull() | ~is_finite(kwh), "bad_kwh")
        .when(kwh < 0, "negative_kwh")
        .when(F.col("reading_datetime").isNull(), "bad_time")
        .otherwise(ACCEPTED_OUTCOME)
    )
    return parsed.select(
        *[name for name in raw_rows.columns if name not in text_cols],
        outcome.alias("outcome"),
        F.col("id_text").alias("lcl_id"),
        "reading_datetime",
        F.when(is_finite(kwh), text.round_kwh("kwh_text", kwh)).alias("kwh"),
    )


def is_accepted() -> Column:
    """Return true for rows from :func:`clean_fields` that passed validation."""
    return F.col("outcome") == ACCEPTED_OUTCOME


def count_outcomes(cleaned: DataFrame) -> DataFrame:
    """Return the row count, share of all rows and first row number for each outcome."""
    outcome_counts = cleaned.groupBy("outcome").agg(
        F.count("*").alias("row_count"), F.min("row_no").alias("first_row_no")
    )
    total_rows = F.sum("row_count").over(Window.partitionBy())
    share = F.col("row_count") / total_rows
    return outcome_counts.select(
        "outcome", "row_count", share.alias("share"), "first_row_no"
    )
