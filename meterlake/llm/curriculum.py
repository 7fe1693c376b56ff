"""Mix data sources according to target weights that vary over the course of training.

A schedule defines a source's ``weight`` at given ``progress`` values, from 0 (the start of
training) to 1. Weights are linearly interpolated between these knots and constant outside them.
The schedule's integral determines the source's share of the budget, and its cumulative integral
determines how many of those words should be consumed by any point in training. Each source's
documents are randomly ordered and assigned cumulative offsets; inverting the cumulative integral
at a document's midpoint gives its position in training.

No source's documents are collected, and large sources are split into slices summed independently.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions import ColumnOrName, as_column
from meterlake.llm.expressions import index_range
from meterlake.llm.frames import wrap_row_in_struct, checkpoint_and_release
from meterlake.operators.ordering import sort_and_checkpoint, with_row_number


@dataclass(frozen=True)
class MixSettings:
    """Budget and shuffling settings for a data mix.

    Attributes:
        budget: number of words to sample, as a multiple of the corpus word count.
        max_epochs: maximum number of times a document may be sampled.
        seed: random seed for the document order within each source.
        slices: number of hash buckets per source; each must be small enough for one task.
    """

    budget: float = 1.5
    max_epochs: int = 2
    seed: int = 0
    slices: int = 1024


def assign_schedules_round_robin(
    docs: DataFrame, curves: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``curves`` round-robin to the sources, sorted by code point with nulls last.

    Each curve lists weights at evenly spaced points from the start to the end of training.
    """
    sources = sort_and_checkpoint(
        docs.select("source").distinct(), [F.col("source").asc_nulls_last()]
    )
    curve_array = F.array(
        *(F.lit([float(weight) for weight in curve]) for curve in curves)
    )
    curve = F.get(curve_array, (F.col("position") % len(curves)).cast("int"))
    num_steps = F.greatest(F.size(curve) - 1, F.lit(1))
    return (
        with_row_number(sources, first=0)
        .select(
            "source",
            num_steps.alias("steps"),
            F.posexplode(curve).alias("step", "weight"),
        )
        .select("source", (F.col("step") / F.col("steps")).alias("progress"), "weight")
    )


def allocate_documents(
    docs: DataFrame,
    size: ColumnOrName,
    schedules: DataFrame,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Assign training positions to each row of ``docs`` (doc_id, source and any other columns).

    Returns the original ``row`` as a struct, its ``size``, its source's ``source_size`` and
    ``target``, and ``positions``: the training progress at which each of its epochs is scheduled.
    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed to
    the other sources by weight. A document is included in full if its midpoint falls within the
    target, so each source deviates from its target by at most half a document.

    Null is treated as a separate source. Documents with a null or zero size, or whose source has
    no schedule, get no positions. Duplicate rows count as separate documents, and the order of
    rows with the same id, source and size is unspecified.
    """
    size = F.greatest(as_column(size).cast("bigint"), F.lit(0))
    sort_key = F.xxhash64("doc_id", F.lit(settings.seed))
    keyed_docs = wrap_row_in_struct(
        docs, source=_source_key(), size=size, order=sort_key
    ).withColumn("slice", F.pmod(F.xxhash64("order", "size"), F.lit(settings.slices)))
    slice_sizes = checkpoint_and_release(
        keyed_docs.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    )
    source_sizes = slice_sizes.groupBy("source").agg(
        F.sum("slice_size").alias("source_size")
    )
    sources = _with_targets(
        source_sizes.join(integrate_schedules(schedules), "source", "left"), settings
    )
    slice_start = _exclusive_running_sum(
        "slice_size", Window.partitionBy("source").orderBy("slice")
    )
    slice_offsets = slice_sizes.withColumn("slice_start", slice_start).join(
        sources, "source"
    )

    slice_window = Window.partitionBy("source", "slice").orderBy(
        "order", "row.doc_id", "size"
    )
    midpoint = (
        F.col("slice_start")
        + _exclusive_running_sum("size", slice_window)
        + F.col("size") / 2
    )
    remaining = F.col("target") - F.col("middle")
    num_epochs = F.when(
        F.col("size") > 0, F.ceil(remaining / F.col("source_size")).cast("int")
    )

    def compute_position(epoch: Column) -> Column:
        consumed_fraction = (F.col("middle") + epoch * F.col("source_size")) / F.col(
            "target"
        )
        return _progress_at_area(consumed_fraction * F.col("area"), F.col("pieces"))

    return (
        keyed_docs.join(slice_offsets, ["source", "slice"])
        .withColumn("middle", midpoint)
        .withColumn("positions", F.transform(index_range(num_epochs), compute_position))
        .select("row", "size", "source_size", "target", "positions")
    )


def build_training_order(allocation: DataFrame) -> DataFrame:
    """Return one row per document and epoch, range-partitioned and sorted by ``position``.

    Appends ``epoch`` (zero-based) and ``position``, replacing any columns with those names.
    """
    samples = allocation.select(
        "row", F.posexplode("positions").alias("epoch", "position")
    )
    sort_cols = ["position", "row.doc_id", "epoch"]
    output_row = (
        F.col("row")
        .withField("epoch", F.col("epoch"))
        .withField("position", F.col("position"))
    )
    sorted_samples = samples.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    return sorted_samples.select(output_row.alias("row")).select("row.*")


def integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Compute the ``area`` under each source's schedule and its sorted linear segments (``pieces``).

    Weights at the same progress are averaged. Rows with a null progress or weight are ignored. A
    negative or infinite weight, or a progress outside [0, 1], raises an error.
    """
    is_valid = (
        F.col("progress").between(0, 1)
        & (F.col("weight") >= 0)
        & (F.col("weight") < math.inf)
    )
    error = F.raise_error(
        "A schedule needs progress from 0 to 1 and finite weights from 0"
    )
    knots = (
        schedules.filter(F.col("progress").isNotNull() & F.col("weight").isNotNull())
        .groupBy(
            _source_key().alias("source"), F.col("progress").cast("double").alias("at")
        )
        .agg(
            F.avg(
                F.when(is_valid, F.col("weight").cast("double")).otherwise(error)
            ).alias("w")
        )
    )
    knot_window = Window.partitionBy("source").orderBy("at")
    progress, weight = F.col("at"), F.col("w")

    def build_segment(start: Column, end: Column, end_weight: Column) -> Column:
        return F.struct(
            start.alias("start"),
            weight.alias("weight"),
            F.try_divide(end_weight - weight, end - start).alias("slope"),
            ((end - start) * (weight + end_weight) / 2).alias("area"),
        )

    initial_segment = F.when(
        F.lag(progress).over(knot_window).isNull(),
        build_segment(F.lit(0.0), progress, weight),
    )
    next_segment = build_segment(
        progress,
        F.lead(progress, 1, 1.0).over(knot_window),
        F.coalesce(F.lead(weight).over(knot_window), weight),
    )
    segments = (
        knots.select("source", F.array(initial_segment, next_segment).alias("pieces"))
        .select("source", F.inline("pieces"))
        .filter(F.col("area") > 0)
        .withColumn(
            "before",
            _exclusive_running_sum(
                "area", Window.partitionBy("source").orderBy("start")
            ),
        )
    )
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("start", "before", "weight", "slope"))
    )
    return segments.groupBy("source").agg(
        F.max(F.col("before") + F.col("area")).alias("area"),
        sorted_segments.alias("pieces"),
    )


def _with_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Allocate the budget by ``area``, using water-filling to redistribute capped sources' excess."""
    sources = checkpoint_and_release(sources.fillna({"area": 0.0}))
    area = F.col("area")
    cap = F.when(area > 0, F.col("source_size") * settings.max_epochs).otherwise(0)
    budget = settings.budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    scale = 0.0
    while True:
        is_capped = cap <= scale * area
        # Decimal sums are order-independent, which keeps the scale deterministic across runs.
        capped_total, uncapped_area = sources.agg(
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, area.cast("decimal(38,18)"))),
        ).first()
        next_scale = (
            (budget - (capped_total or 0)) / float(uncapped_area)
            if uncapped_area
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), scale * area)
            )
        scale = next_scale


def _progress_at_area(area: Column, segments: Column) -> Column:
    """Return the progress at which a schedule's cumulative integral reaches a positive ``area``."""
    segment = F.element_at(
        F.filter(segments, lambda segment: segment["before"] < area), -1
    )
    remaining = area - segment["before"]
    weight = segment["weight"]
    # Solve weight * t + slope * t^2 / 2 = remaining, in a form that is also valid for zero slope.
    end_weight = F.sqrt(
        F.greatest(weight * weight + 2 * segment["slope"] * remaining, F.lit(0.0))
    )
    return F.least(segment["start"] + 2 * remaining / (weight + end_weight), F.lit(1.0))


def _source_key() -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("name"))


def _exclusive_running_sum(column: str, window: Window) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(preceding_rows), F.lit(0))
