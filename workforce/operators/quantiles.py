"""Exact quantiles per group without gathering a group's values in one task.

Linear interpolation between order statistics at position q * (n - 1),
counting from 0, as ``percentile`` computes it.  The steps:

1. count each distinct (group, value) pair — a plain aggregation, so a
   large group is spread over many reducers by value;
2. cut every group into about ``buckets`` ranges at approximate quantiles
   (``percentile_approx`` keeps a sketch of bounded size per group);
3. total the counts per (group, range) and accumulate them over the ranges of
   a group — at most ``buckets`` rows per group;
4. only inside the one range that holds each wanted rank are distinct values
   ranked, a window over at most a few times n / buckets values.

Spark's ``percentile`` aggregate instead keeps one counter per distinct value
of a group in the task that merges the group.  It is used when an
approximate distinct count shows every group below ``in_memory_limit``
distinct values, which bounds that memory; larger groups take the steps above.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce.operators.joins import join_lookup
from workforce.session import checkpoint_root

DEFAULT_BUCKETS = 64
# Most distinct values per group for which the in-memory aggregate is used.
IN_MEMORY_DISTINCT_LIMIT = 200_000


def exact_quantiles(df: DataFrame, group: str | None, value: str, quantiles: list[float],
                    names: list[str], buckets: int = DEFAULT_BUCKETS,
                    in_memory_limit: int = IN_MEMORY_DISTINCT_LIMIT, decimals: int | None = None) -> DataFrame:
    """One row per group (or one row overall when ``group`` is None) with the count of
    non-null values as ``n`` and one column per quantile; groups without values are absent.

    ``decimals`` are the most that an exact result can have, as for money.  Rounding to
    them removes what binary arithmetic adds, so that exact halves are seen as such."""
    exact = (lambda c: F.round(c, decimals)) if decimals is not None else (lambda c: c)
    spark = df.sparkSession
    checkpoint_root(spark)
    g = "_grp"
    keyed = df.select((F.col(group) if group else F.lit(0)).alias(g), F.col(value).cast("double").alias("_v"))
    keyed = keyed.where(F.col("_v").isNotNull() & F.col(g).isNotNull()) if group else keyed.where(F.col("_v").isNotNull())
    # Relative error 5%: compare with a margin.
    widest = keyed.groupBy(g).agg(F.approx_count_distinct("_v", 0.05).alias("_d")).agg(F.max("_d")).first()[0]
    if widest is not None and widest * 1.2 <= in_memory_limit:
        out = keyed.groupBy(g).agg(F.count(F.lit(1)).alias("n"),
                                   F.percentile("_v", F.array(*[F.lit(float(q)) for q in quantiles])).alias("_p"))
        out = out.select(g, "n", *[exact(F.col("_p")[i]).alias(name) for i, name in enumerate(names)])
        return out.withColumnRenamed(g, group) if group else out.drop(g)
    counts = keyed.groupBy(g, "_v").agg(F.count(F.lit(1)).alias("_c")).checkpoint()

    cuts = keyed.groupBy(g).agg(
        F.percentile_approx("_v", [i / buckets for i in range(1, buckets)], buckets * 20).alias("_cuts"))
    # Range index of a value: how many cut points lie below it.
    with_range = join_lookup(counts, cuts, g).withColumn(
        "_b", F.size(F.filter("_cuts", lambda c: c < F.col("_v")))).drop("_cuts")
    ranges = with_range.groupBy(g, "_b").agg(F.sum("_c").alias("_rc"))
    w = Window.partitionBy(g).orderBy("_b")
    ranges = ranges.select(
        g, "_b", "_rc",
        F.coalesce(F.sum("_rc").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_rc").over(Window.partitionBy(g)).alias("_n"))

    # Wanted 0-based ranks: floor and ceil of q * (n - 1) for every quantile.
    wanted = ranges.select(g, "_n").distinct().select(
        g, "_n", F.explode(F.array(*[F.struct(F.lit(i).alias("_qi"), F.lit(float(q)).alias("_q"))
                                    for i, q in enumerate(quantiles)])).alias("_t"))
    pos = F.col("_t._q") * (F.col("_n") - 1)
    wanted = wanted.select(g, "_n", F.col("_t._qi").alias("_qi"), pos.alias("_pos"),
                           F.explode(F.array_distinct(F.array(F.floor(pos).cast("long"), F.ceil(pos).cast("long"))))
                           .alias("_k"))
    # The range holding each wanted rank.
    located = wanted.join(ranges, [g, "_n"]).where((F.col("_before") <= F.col("_k")) & (F.col("_k") < F.col("_before") + F.col("_rc")))
    need = located.select(g, "_b").distinct()
    inside = with_range.join(need, [g, "_b"], "left_semi")
    wv = Window.partitionBy(g, "_b").orderBy("_v")
    inside = inside.select(g, "_b", "_v", "_c",
                           F.coalesce(F.sum("_c").over(wv.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_vb"))
    picked = (located.join(inside, [g, "_b"])
              .where((F.col("_before") + F.col("_vb") <= F.col("_k")) & (F.col("_k") < F.col("_before") + F.col("_vb") + F.col("_c")))
              .select(g, "_n", "_qi", "_pos", "_k", "_v"))
    per_q = picked.groupBy(g, "_n", "_qi", "_pos").agg(
        F.min_by("_v", "_k").alias("_lo"), F.max_by("_v", "_k").alias("_hi"))
    frac = F.col("_pos") - F.floor(F.col("_pos"))
    per_q = per_q.withColumn("_val", exact(F.col("_lo") + (F.col("_hi") - F.col("_lo")) * frac))
    wide = per_q.groupBy(g, "_n").agg(*[F.max(F.when(F.col("_qi") == i, F.col("_val"))).alias(name)
                                        for i, name in enumerate(names)])
    out = wide.withColumnRenamed("_n", "n")
    if group:
        return out.withColumnRenamed(g, group)
    return out.drop(g)
