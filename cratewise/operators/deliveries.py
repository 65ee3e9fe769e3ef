"""On-time performance and temperature breach reports over the delivery view."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, percentile_approx

from cratewise.functions.numbers import ratio, percent_of_total
from cratewise.functions.times import is_on_time
from cratewise.operators.ordering import number_rows
from cratewise.operators.relational import (
    aggregate_rows,
    sum_counts,
    label_subtotals,
    aggregate_with_subtotals,
)

# The relative rank error of `percentile_approx` is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5000


def compute_kpis(
    deliveries: DataFrame, dimensions: Sequence[str] = ("region", "channel", "route")
) -> DataFrame:
    """Compute delivery count, mean delay, on-time rate and breach rate, overall and by each dimension.

    Undelivered shipments have no delay, so they are excluded from the on-time rate but included in the breach rate.
    """
    counts = {
        "delivery_count": F.count("*"),
        "timed_count": F.count("delay_hours"),
        "on_time_count": count_if("on_time"),
        "breach_count": count_if("temp_excursion"),
    }
    pre_aggregated = deliveries.groupBy(*dimensions).agg(
        *(count.alias(name) for name, count in counts.items()),
        F.sum("delay_hours").alias("delay"),
    )
    subtotals = aggregate_with_subtotals(
        pre_aggregated,
        [(dimension,) for dimension in dimensions],
        *(sum_counts(name).alias(name) for name in counts),
        F.sum("delay").alias("delay"),
    )
    return subtotals.select(
        *label_subtotals(**{dimension: col(dimension) for dimension in dimensions}),
        "delivery_count",
        "timed_count",
        ratio(col("delay"), col("timed_count"), 2)
        .cast("decimal(12,2)")
        .alias("avg_delay_hours"),
        percent_of_total(col("on_time_count"), col("timed_count")).alias("on_time_pct"),
        "breach_count",
        percent_of_total(col("breach_count"), col("delivery_count")).alias(
            "breach_pct"
        ),
    )


def rank_by_breach_rate(deliveries: DataFrame, group_col: str = "region") -> DataFrame:
    """Rank groups by descending unrounded breach rate and flag the worst one."""
    counts = deliveries.groupBy(group_col).agg(
        F.count("*").alias("delivery_count"),
        count_if("temp_excursion").alias("breach_count"),
    )
    breach_count = col("breach_count")
    delivery_count = col("delivery_count")
    return number_rows(
        counts, [(breach_count / delivery_count).desc(), group_col]
    ).rows.select(
        group_col,
        col("position").cast("int").alias("rank"),
        delivery_count,
        breach_count,
        percent_of_total(breach_count, delivery_count).alias("breach_pct"),
        (col("position") == 1).alias("is_worst"),
    )


def compute_on_time_by_grace(
    deliveries: DataFrame, grace_hours: Sequence[int] = (0, 1, 2, 4)
) -> DataFrame:
    """Compute the on-time rate for each grace period in a single pass."""
    counts = (
        {
            "grace_hours": lit(hours),
            "timed_count": F.count(is_on_time(hours)),
            "on_time_count": count_if(is_on_time(hours)),
        }
        for hours in grace_hours
    )
    on_time_pct = percent_of_total(col("on_time_count"), col("timed_count"))
    return aggregate_rows(deliveries, counts).withColumn("on_time_pct", on_time_pct)


def delay_percentiles(
    deliveries: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate delay percentiles per route and overall, using mergeable quantile sketches of bounded size."""
    delays = deliveries.filter(col("delay_hours").isNotNull()).select(
        "route", "delay_hours"
    )
    estimates = percentile_approx(
        "delay_hours", [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    subtotals = aggregate_with_subtotals(
        delays,
        [("route",)],
        F.count("delay_hours").alias("timed_count"),
        estimates.alias("at"),
    )
    return subtotals.select(
        "route",
        "timed_count",
        *(col("at")[i].alias(f"p{p}_hours") for i, p in enumerate(percentiles)),
    )
