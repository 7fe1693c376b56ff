"""Load curves: arrays with one value for each hour of the day."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.functions import ColumnOrName
from meterlake.functions.calendar import HOURS_PER_DAY


def hourly_curve_from_expr(template: str) -> Column:
    """Build a curve from a SQL expression template, substituting 0 to 23 for ``{hour}``."""
    hourly_exprs = ", ".join(
        template.format(hour=hour) for hour in range(HOURS_PER_DAY)
    )
    return F.expr(f"array({hourly_exprs})")


def hourly_curve(agg_func: str, column: str) -> Column:
    """Aggregate a column by ``hour`` into a curve. Hours without rows are null."""
    return hourly_curve_from_expr(
        f"{agg_func}({column}) FILTER (WHERE hour = {{hour}})"
    )


def mean_curve(column: str) -> Column:
    """Aggregate a column of curves to their element-wise mean."""
    return hourly_curve_from_expr(f"avg({column}[{{hour}}])")


def total(curve: ColumnOrName) -> Column:
    """Sum a curve's values, returning null if any value is null."""
    return F.aggregate(curve, F.lit(0.0), lambda acc, x: acc + x)


def squared_distance(curve_a: ColumnOrName, curve_b: ColumnOrName) -> Column:
    """Return the squared Euclidean distance between two curves."""
    return total(
        F.zip_with(
            curve_a, curve_b, lambda left, right: (left - right) * (left - right)
        )
    )
