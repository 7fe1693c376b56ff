"""Column expressions that run in the JVM and are independent of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that each is evaluated once per row.

    Predicate pushdown inlines projected expressions into the filter, which would reparse a string
    for every predicate on it. Spark cannot push down predicates on a generator's output.
    """
    passthrough_columns = [name for name in rows.columns if name not in columns]
    return rows.withColumns(columns).select(
        *passthrough_columns, F.inline(F.array(F.struct(*columns)))
    )


def set_bit_positions(mask: ColumnOrName, width: int) -> Column:
    """Return the ascending zero-based positions of set bits in a mask's lowest ``width`` bits."""
    positions = F.sequence(F.lit(0), F.lit(width - 1))
    return F.filter(positions, lambda position: F.bit_get(mask, position) == 1)


def row_index_in_partition() -> Column:
    """Return a row's zero-based index in its partition: the lower 33 bits of its monotonic id."""
    return F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
