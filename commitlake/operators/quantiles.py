"""Exact nearest-rank percentiles per group without gathering a group's values.

``percentile_disc`` merges a value-to-count map per group, so one huge group
(a repository with a third of all commits) would need that whole map in one
task.  Here the selection runs in two passes:

For groups whose distinct values are few enough (measured first), one window
per group ranks them.  Otherwise:

1. values are counted per (group, bin), where bins are log-scaled and
   monotone in the value (about 16 per power of two), a table of at most a
   few thousand rows per group;
2. cumulative bin counts locate, for each wanted rank, the one bin holding
   it; only that bin's (value, count) pairs - combined map-side in the same
   aggregation that produced the bin counts - are ranked.

The result equals the nearest-rank definition: the smallest value v such
that at least p of the group's values are at most v.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitlake.operators.lineage import cut_lineage

BINS_PER_OCTAVE = 16


def _bin(v: Column) -> Column:
    """Monotone bin of a double: sign * floor(log2(|v| + 1) * BINS_PER_OCTAVE)."""
    mag = F.floor(F.log2(F.abs(v) + F.lit(1.0)) * F.lit(BINS_PER_OCTAVE))
    return F.when(v < 0, -mag - 1).otherwise(mag).cast("long")


# Groups with at most this many distinct values are ranked in one window task each.
MAX_WINDOW_VALUES = 2_000_000


def exact_percentiles(df: DataFrame, group_cols: list[str], value_col: str, ps: dict[str, float],
                      max_window_values: int = MAX_WINDOW_VALUES) -> DataFrame:
    """One row per group: ``n`` and a column per entry of ``ps`` (name -> fraction).

    After the (value, count) pairs are materialised, the widest group's
    number of distinct values is measured.  Within ``max_window_values``,
    each group's distinct values are ranked by one window (a proven bound on
    what a task holds); above it, the binned selection below is used.
    """
    g = list(group_cols)
    vals = df.select(*g, F.col(value_col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    # one aggregation feeds every later step: distinct (value, count) pairs per
    # group and bin, materialised once so the input is read once
    pairs = vals.withColumn("_b", _bin(F.col("_v"))).groupBy(*g, "_b", "_v").agg(F.count(F.lit(1)).alias("_vc"))
    pairs = cut_lineage(pairs)
    widest = pairs.groupBy(*g).count().agg(F.max("count")).first()[0] or 0
    if widest <= max_window_values:
        return _by_window(pairs, g, ps)
    counts = pairs.groupBy(*g, "_b").agg(F.sum("_vc").alias("_c"))
    w = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.select(*g, "_b", "_c", F.sum("_c").over(w).alias("_cum"),
                        F.sum("_c").over(Window.partitionBy(*g)).alias("_n"))
    wanted = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(float(p)).alias("p")) for name, p in ps.items()])
    targets = cum.select(*g, "_b", "_c", "_cum", "_n", F.explode(wanted).alias("_t")).select(
        *g, "_b", "_n", F.col("_t.name").alias("_name"),
        F.greatest(F.lit(1), F.ceil(F.col("_t.p") * F.col("_n"))).cast("long").alias("_rank"),
        (F.col("_cum") - F.col("_c")).alias("_before"), F.col("_cum"))
    targets = targets.where((F.col("_before") < F.col("_rank")) & (F.col("_rank") <= F.col("_cum")))
    targets = targets.select(*g, "_b", "_n", "_name", (F.col("_rank") - F.col("_before")).alias("_in_bin"))
    # only values in a bin holding a wanted rank go on, as distinct (value, count) pairs
    in_bins = pairs.join(targets.select(*g, "_b"), g + ["_b"], "left_semi")
    wv = Window.partitionBy(*g, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = in_bins.select(*g, "_b", "_v", F.sum("_vc").over(wv).alias("_upto"),
                            (F.sum("_vc").over(wv) - F.col("_vc")).alias("_below"))
    picked = targets.join(ranked, g + ["_b"]).where(
        (F.col("_below") < F.col("_in_bin")) & (F.col("_in_bin") <= F.col("_upto")))
    wide = picked.groupBy(*g, F.col("_n").alias("n")).pivot("_name", list(ps)).agg(F.first("_v"))
    return wide.select(*g, "n", *list(ps))


def _by_window(pairs: DataFrame, g: list[str], ps: dict[str, float]) -> DataFrame:
    """Nearest-rank percentiles from per-group running counts over distinct values."""
    w = Window.partitionBy(*g).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = pairs.select(*g, "_v", F.sum("_vc").over(w).alias("_upto"),
                          F.sum("_vc").over(Window.partitionBy(*g)).alias("_n"))
    picks = [F.min(F.when(F.col("_upto") >= F.greatest(F.lit(1), F.ceil(F.lit(float(p)) * F.col("_n"))),
                          F.col("_v"))).alias(name) for name, p in ps.items()]
    return ranked.groupBy(*g).agg(F.first("_n").alias("n"), *picks).select(*g, "n", *list(ps))
