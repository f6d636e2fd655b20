"""Exact quantiles per group without holding a group's values in one task.

Equal values are counted first. The counts of coarse ranges of values tell in which
range a quantile lies; only inside those ranges are single values counted through.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(rows: DataFrame, keys: list[str], value: str, quantiles: dict[str, float], width: float,
                    times: str | None = None) -> DataFrame:
    """One row per group with ``n`` values and a column for each named quantile.

    Of sorted values x1 to xn the q-quantile is the linear interpolation at position
    1 + q(n - 1). NULL values do not count, and a group without others is absent. ``times``
    names a column that tells how often a row counts. A task gets the distinct values of a
    group that lie within one range of ``width``.
    """
    counts = (rows.where(F.col(value).isNotNull()).groupBy(*keys, F.floor(F.col(value) / width).alias("_range"), F.col(value).alias("_value"))
              .agg((F.sum(times) if times else F.count("*")).alias("_rows")))
    ranges = counts.groupBy(*keys, "_range").agg(F.sum("_rows").alias("_in_range"))
    group = Window.partitionBy(*keys)
    up_to = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = ranges.withColumns({"n": F.sum("_in_range").over(group), "_before": F.sum("_in_range").over(up_to) - F.col("_in_range")})
    # A quantile lies between the values at two neighbouring ranks.
    wanted = []
    for name, q in quantiles.items():
        at = F.lit(q) * (F.col("n") - 1)
        wanted += [F.struct(F.lit(name).alias("name"), F.lit(step).alias("step"), (F.floor(at) + step).alias("rank"), (at - F.floor(at)).alias("part"))
                   for step in (0, 1)]
    picks = ranges.select(*keys, "_range", "n", "_before", "_in_range", F.explode(F.array(*wanted)).alias("_pick")).where(
        (F.col("_pick.rank") >= F.col("_before")) & (F.col("_pick.rank") < F.col("_before") + F.col("_in_range")))
    picks = picks.groupBy(*keys, "_range", "n", "_before").agg(F.collect_list("_pick").alias("_picks"))
    inside = Window.partitionBy(*keys, "_range").orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)
    found = (counts.join(picks.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_range").alias("_picked"), "n", "_before", "_picks"),
                         reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], F.col("_range") == F.col("_picked")))
             .withColumn("_end", F.col("_before") + F.sum("_rows").over(inside))
             .select(*keys, "n", "_value", "_end", "_rows", F.explode("_picks").alias("_pick"))
             .where((F.col("_pick.rank") < F.col("_end")) & (F.col("_pick.rank") >= F.col("_end") - F.col("_rows"))))
    ends = found.groupBy(*keys, "n", "_pick.name", "_pick.part").agg(*[
        F.max(F.when(F.col("_pick.step") == step, F.col("_value"))).alias(end) for step, end in enumerate(("_low", "_high"))])
    value_of = F.col("_low") + F.coalesce(F.col("part") * (F.col("_high") - F.col("_low")), F.lit(0))
    return ends.groupBy(*keys, "n").agg(*[F.max(F.when(F.col("name") == name, value_of)).alias(name) for name in quantiles])
