"""Exact descriptive statistics with bounded memory usage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    col,
    count,
    expr,
    floor,
    lit,
    stddev_samp,
    struct,
    when,
)

from wattloom.functions.columns import map_lookup, alias_columns
from wattloom.functions.numbers import null_to_zero
from wattloom.operators.ordering import with_running_sums
from wattloom.operators.reshape import unpivot_non_null
from wattloom.session import create_literal_df

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def describe(
    df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and exact interpolated quantiles.

    Spark's exact percentile collects all distinct values in one task. This function instead counts them,
    ranks them with a distributed sort, and keeps only the values at the required ranks.
    """
    agg_funcs = (count, avg, stddev_samp, F.min, F.max)
    [summary] = df.agg(
        *[struct(*[func(name) for func in agg_funcs]).alias(name) for name in columns]
    ).collect()
    # All columns share one global ranking, so each is offset by the value counts of the preceding columns.
    stats_rows, rank_offset = [], 0
    for name in sorted(columns):
        stats_rows.append((name, *summary[name], rank_offset))
        rank_offset += summary[name][0]
    stats_df = create_literal_df(
        df.sparkSession,
        stats_rows,
        "measure string, n_values long, mean_value double, std_value double,"
        " min_value double, max_value double, ranked_before long",
    )

    value_counts = (
        unpivot_non_null(df, [], columns, "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    ranked = with_running_sums(value_counts, ["measure", "value"], ranked="count").join(
        broadcast(stats_df), "measure"
    )
    last_rank = col("ranked") - col("ranked_before") - 1
    quantile_exprs = {}
    for name, fraction in quantiles.items():
        rank = (col("n_values") - 1) * fraction
        lower, upper = (
            F.min(when(last_rank >= round_func(rank), col("value")))
            for round_func in (floor, ceil)
        )
        quantile_exprs[name] = when(lower == upper, lower).otherwise(
            lower + (upper - lower) * F.min(rank % 1)
        )
    quantiles_df = ranked.groupBy("measure").agg(*alias_columns(**quantile_exprs))
    return stats_df.join(quantiles_df, "measure", "left").select(
        "measure",
        "n_values",
        "mean_value",
        "std_value",
        "min_value",
        *quantiles,
        "max_value",
    )


def compute_histograms(df: DataFrame, columns: Sequence[str], n_bins: int) -> DataFrame:
    """Compute an equal-width histogram between each column's min and max, including empty bins."""
    [bounds] = df.agg(
        *[array(F.min(name), F.max(name)).alias(name) for name in columns]
    ).collect()
    lower_bounds, widths, bin_rows = {}, {}, []
    for name in columns:
        low, high = bounds[name]
        if low is None:
            continue
        if low == high:
            low, high = low - 0.5, high + 0.5
        lower_bounds[name], widths[name] = low, (high - low) / n_bins
        bin_starts = [low + step * widths[name] for step in range(n_bins)]
        bin_rows += [
            (name, bin_no, *edges)
            for bin_no, edges in enumerate(zip(bin_starts, [*bin_starts[1:], high]), 1)
        ]
    all_bins = create_literal_df(
        df.sparkSession,
        bin_rows,
        "measure string, bin_no int, bin_start double, bin_end double",
    )
    if not bin_rows:
        return all_bins.withColumn("n_values", lit(0).cast("long"))

    # Binary search the bin edges, since floating-point division by the width can select the wrong bin.
    values = unpivot_non_null(df, [], columns, "measure", "value").withColumns(
        {
            "low": map_lookup("measure", lower_bounds),
            "width": map_lookup("measure", widths),
            "bin_no": lit(1),
        }
    )
    for step in (2**power for power in reversed(range(n_bins.bit_length()))):
        can_advance = f"bin_no + {step} <= {n_bins} AND low + (bin_no + {step - 1}) * width <= value"
        values = values.withColumn(
            "bin_no", expr(f"IF({can_advance}, bin_no + {step}, bin_no)")
        )
    counts = values.groupBy("measure", "bin_no").count()
    return all_bins.join(counts, ["measure", "bin_no"], "left").select(
        *all_bins.columns, null_to_zero("count").alias("n_values")
    )
