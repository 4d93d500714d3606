"""Mix data sources into a curriculum-based training order, using only built-in Spark functions.

A source's ``schedule`` lists its weights at evenly spaced points in training, with linear interpolation between.
Its integral is the source's overall weight, which determines its target word count. The integral up to a given
position, scaled to that target, is the cumulative demand for its words. Each source's documents are taken in
shuffled order, once per epoch, and each is placed where the cumulative demand reaches its midpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    forall,
    greatest,
    least,
    lit,
    raise_error,
    regexp_count,
    sequence,
    shiftright,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from wattloom.functions.columns import let, alias_columns
from wattloom.llm.tables import temp_column_name, stored, expand_struct
from wattloom.operators.lookup import broadcast_if_small
from wattloom.operators.ordering import number_rows, with_running_sums


def word_count(text: str) -> Column:
    """Count the words separated by ASCII whitespace. Return 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``schedules`` round-robin to the corpus's sources, sorted by code point with nulls last."""
    sources = number_rows(
        docs.select("source").distinct(), [asc_nulls_last("source")], "number"
    ).rows
    choices = array(*(lit(list(map(float, schedule))) for schedule in schedules))
    return sources.select(
        "source", choices[(col("number") - 1) % len(schedules)].alias("schedule")
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return each source's ``schedule``, padded to at least two points, and the cumulative ``areas`` under it."""
    raw_schedule = col("schedule").cast("array<double>")
    is_valid = (F.size(raw_schedule) > 0) & forall(
        raw_schedule, lambda weight: (weight >= 0) & (weight < float("inf"))
    )
    validated = when(is_valid, raw_schedule).otherwise(
        raise_error("a schedule needs finite weights of 0 or more")
    )
    points = col("schedule")
    num_steps = F.size(points) - 1

    def accumulate_area(areas: Column, step: Column) -> Column:
        return array_append(
            areas, areas[step - 1] + (points[step - 1] + points[step]) / 2 / num_steps
        )

    return (
        schedules.groupBy("source")
        .agg(F.max(validated).alias("schedule"))
        .withColumn(
            "schedule",
            when(F.size(points) == 1, concat(points, points)).otherwise(points),
        )
        .withColumn(
            "areas",
            aggregate(
                sequence(lit(1), num_steps),
                lit([0.0]).cast("array<double>"),
                accumulate_area,
            ),
        )
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, redistributing what sources capped by ``max_epochs`` cannot supply.

    Sources reach their cap in order of size per unit weight. For each source, assume all earlier sources are capped
    and divide the remaining budget by the remaining weight. The largest ratio is the actual allocation rate.
    """
    weight = col("weight")
    size = col("source_size")
    weighted = sources.withColumn(
        "weight", coalesce(try_element_at("areas", lit(-1)), lit(0.0))
    )
    sort_keys = [try_divide(size, weight).asc_nulls_last(), "source"]
    running_sums = with_running_sums(weighted, sort_keys, sizes=size, weights=weight)
    remaining_budget = budget * col("sizes_total") - max_epochs * (col("sizes") - size)
    budget_per_weight = try_divide(
        remaining_budget, col("weights_total") - col("weights") + weight
    )
    allocation_rate = (
        running_sums.filter(weight > 0).agg(F.max(budget_per_weight)).scalar()
    )
    target = least(
        (max_epochs * size).cast("double"), weight * coalesce(allocation_rate, lit(0.0))
    )
    return running_sums.select(*sources.columns, target.alias("target"))


def _inverse_demand_cdf(fraction: Column, demand: Column) -> Column:
    """Return the training position, from 0 to 1, at which a source reaches ``fraction`` of its total demand."""
    points = demand["schedule"]
    areas = demand["areas"]
    num_steps = F.size(points) - 1
    target_area = fraction * areas[num_steps]

    def interpolate_position(step: Column) -> Column:
        residual = (target_area - areas[step]) * num_steps
        intercept = points[step]
        slope = points[step + 1] - points[step]
        # Solve intercept * x + slope * x * x / 2 = residual, in a form that also holds when the slope is zero.
        offset = try_divide(
            2 * residual,
            intercept
            + sqrt(greatest(lit(0.0), intercept * intercept + 2 * slope * residual)),
        )
        return (step + coalesce(offset, lit(0.0))) / num_steps

    return let(
        F.size(
            F.filter(F.slice(areas, 2, num_steps - 1), lambda area: area < target_area)
        ),
        interpolate_position,
    )


def _plan_document_copies(
    size: Column, midpoint: Column, demand: Column, max_epochs: int
) -> Column:
    """Build a document's sampling plan, with one copy for each epoch in which its midpoint is below the target."""
    source_size = demand["source_size"]
    target = demand["target"]
    midpoints = array(*(midpoint + epoch * source_size for epoch in range(max_epochs)))
    sampled_midpoints = F.filter(
        midpoints, lambda offset: (size > 0) & (offset < target)
    )
    positions = transform(
        sampled_midpoints, lambda offset: _inverse_demand_cdf(offset / target, demand)
    )
    sampled_words = size * F.size(sampled_midpoints)
    return struct(
        *alias_columns(
            size=size,
            source_size=source_size,
            target=target,
            taken=sampled_words,
            positions=positions,
        )
    )


def _quoted_column_names(df: DataFrame) -> list[str]:
    return [f"`{name.replace('`', '``')}`" for name in df.columns]


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and where each document appears in the training order.

    ``schedules`` has the columns ``source`` and ``schedule``. The mix targets ``budget`` times the corpus's word
    count and uses each document at most ``max_epochs`` times. Adds ``size``, ``source_size``, the source's
    ``target``, the words ``taken`` from the document, and the training ``positions`` of its copies, from 0 to 1.
    Documents are never split, so a source misses its target by at most half a document.

    Null is treated as a regular source, and sources without a schedule are not sampled. Null and blank texts have
    size 0 and are not sampled. Duplicate rows count as separate documents. Results are deterministic regardless of
    input partitioning: each source is bucketed by hash range, which also spreads large sources across tasks.
    """
    num_buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Intermediate columns use temporary names so Spark can prune the input columns, especially the text.
    source_key, size, shuffle_key, bucket, demand, offset, midpoint = (
        temp_column_name() for _ in range(7)
    )
    temp_columns = {
        source_key: struct("source"),
        size: word_count("text"),
        shuffle_key: xxhash64(lit(seed), "doc_id", "text"),
    }
    bucketed = docs.withColumns(temp_columns).withColumn(
        bucket, shiftright(shuffle_key, 64 - num_buckets.bit_length())
    )

    bucket_sizes = stored(
        bucketed.groupBy(source_key, bucket).agg(F.sum(size).alias(size))
    )
    sources = bucket_sizes.groupBy(col(source_key)["source"].alias("source")).agg(
        F.sum(size).alias("source_size")
    )
    curves = _integrate_schedules(schedules).withColumnRenamed("source", "listed")
    sources = sources.join(
        curves, col("source").eqNullSafe(col("listed")), "left"
    ).drop("listed")
    demands = _with_targets(sources, budget, max_epochs)
    demands = demands.select(
        temp_columns[source_key].alias(source_key), struct("*").alias(demand)
    )

    def count_preceding_words(window: WindowSpec) -> Column:
        return F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
            size
        )

    offsets = bucket_sizes.select(
        source_key,
        bucket,
        count_preceding_words(Window.partitionBy(source_key).orderBy(bucket)).alias(
            offset
        ),
    )
    joined = bucketed.join(broadcast_if_small(demands), source_key).join(
        broadcast_if_small(offsets), [source_key, bucket]
    )
    offset_in_bucket = count_preceding_words(
        Window.partitionBy(source_key, bucket).orderBy(shuffle_key, "doc_id")
    )
    joined = joined.withColumn(midpoint, col(offset) + offset_in_bucket + col(size) / 2)
    plan = _plan_document_copies(col(size), col(midpoint), col(demand), max_epochs)
    return expand_struct(
        joined.select(*_quoted_column_names(docs), size, midpoint, demand), plan
    ).drop(size, midpoint, demand)


def training_order(plan: DataFrame) -> DataFrame:
    """Explode a plan into one row per document copy, globally sorted by ``position``."""
    return (
        plan.withColumn("position", explode("positions"))
        .drop("positions")
        .orderBy("position", "doc_id")
    )


def mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return the document copies sampled by ``plan_mix`` in training order, with only the input columns."""
    packed = docs.select(
        "doc_id",
        "text",
        "source",
        struct(docs.colRegex("`(?!text$).*`")).alias("others"),
    )
    ordered = training_order(
        plan_mix(packed, schedules, budget, max_epochs, seed)
    ).select("text", "others.*")
    return ordered.select(_quoted_column_names(docs))
