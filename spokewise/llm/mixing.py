"""Mix sources to target weights, with a cap on how often a source is repeated.

Targets follow capped water-filling. Every source gets a share of the total in
proportion to its weight; a source whose share exceeds ``max_epochs`` times its
own size is clamped there and its excess goes to the others by weight, until
none is above its cap. All shares then stand at one common level per unit of
weight, so the fixed point has a closed form over the sources sorted by
``cap / weight``; no loop is needed.

A target is met with whole and fractional repetitions: every document of the
source is taken ``floor(target / size)`` times, and one more pass takes documents
in a seeded random order until the remaining words are used up. Only the document
at the end of that pass is taken in part, so a source meets its target to a word.

The random order is cut into ``ORDER_BINS`` equal bins of a hash. Summing bins
first means that only the documents of the one bin where a source's last pass ends
are put in an explicit order, however large the source is.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.session import written

ORDER_BINS = 1024


def cyclic_weights(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Add ``weight``: the given weights in turn, over the sources by code point, NULL last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return sizes.withColumn("weight", F.get(cycle, rank % len(weights)))


def water_fill(sizes: DataFrame, total: Column, max_epochs: float) -> DataFrame:
    """Add ``target`` to one row per source ``(source, source_size, weight)``.

    ``total`` is what all targets add up to; where even all caps together are less,
    every source stops at its cap. Sources without words or weight get 0.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    live = (F.col("weight") > 0) & (F.col("source_size") > 0)
    ratio = F.when(live, cap / F.col("weight"))
    by_ratio = Window.orderBy(F.col("ratio").asc_nulls_last(), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    after = by_ratio.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("live_weight").over(after)
    return (
        sizes.withColumn("total", total.cast("double"))
        .withColumn("cap", F.when(live, cap).otherwise(0.0))
        .withColumn("live_weight", F.when(live, F.col("weight")).otherwise(0.0))
        .withColumn("ratio", ratio)
        .withColumn("level", F.when(F.col("ratio").isNotNull(), level))
        # The first level that the remaining sources can all take; those after it are lower.
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(everything))
        .withColumn("target", F.coalesce(F.least(F.col("cap"), F.col("level") * F.col("live_weight")), F.col("cap")))
        .drop("total", "cap", "live_weight", "ratio", "level")
    )


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: tuple[float, ...] = (3.0, 1.0, 2.0),
    budget: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 7,
    order: Column | None = None,
) -> DataFrame:
    """How much of each document a weighted mix takes.

    ``docs`` needs ``doc_id`` and ``source``; ``size`` is the document's size. Returns
    ``(doc_id, size, source, source_size, target, taken)``, one row per row of ``docs``.
    ``budget`` is the mix's size in multiples of the whole corpus. NULL is a source of its
    own. Documents of size 0 are taken 0 times; an empty table gives no rows. Rows that
    repeat in full are separate documents. The same seed gives the same mix. The random order is drawn from ``order``,
    ``doc_id`` by default; give it where ids differ from run to run.
    """
    draw = F.xxhash64(F.lit(seed), F.col("doc_id") if order is None else order)
    rows = written(
        docs.select("doc_id", "source", F.coalesce(size, F.lit(0)).cast("long").alias("size"), draw.alias("draw"))
        .withColumn("bin", F.pmod("draw", F.lit(ORDER_BINS)).cast("int")),
        "mix-sizes",
    )
    bins = rows.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    sizes = bins.groupBy("source").agg(F.sum("bin_size").alias("source_size"))
    total = F.sum("source_size").over(Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    plan = (
        water_fill(cyclic_weights(sizes, weights), total * F.lit(float(budget)), max_epochs)
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.round(F.col("target")).cast("long") - F.col("epochs") * F.col("source_size"))
    )
    along = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    plan = plan.withColumnRenamed("source", "of")
    spans = (
        bins.withColumn("bin_start", F.coalesce(F.sum("bin_size").over(along), F.lit(0)))
        .join(plan, F.col("source").eqNullSafe(F.col("of")))
        .select("source", "bin", "bin_size", "bin_start", "source_size", "target", "epochs", "rest")
    )
    spans = written(spans, "mix-plan")
    # A handful of rows per source: which bins the last pass takes in full, and where it ends.
    ends = spans.groupBy("source").agg(
        F.first("source_size").alias("source_size"),
        F.first("target").alias("target"),
        F.first("epochs").alias("epochs"),
        F.min(F.when(F.col("bin_start") + F.col("bin_size") > F.col("rest"), F.struct("bin", (F.col("rest") - F.col("bin_start")).alias("left")))).alias("end"),
    )
    ends = ends.withColumnRenamed("source", "of")
    placed = rows.join(ends, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    whole = F.col("epochs") * F.col("size")
    columns = ["doc_id", "size", "source", "source_size", "target"]
    ending = F.col("bin") == F.coalesce(F.col("end.bin"), F.lit(-1))
    extra = F.when(F.col("end").isNull() | (F.col("bin") < F.col("end.bin")), F.col("size")).otherwise(0)
    settled = placed.where(~ending).select(*columns, (whole + extra).alias("taken"))
    in_bin = Window.partitionBy("source").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("end.left") - F.coalesce(F.sum("size").over(in_bin), F.lit(0))))
    return settled.unionByName(placed.where(ending).select(*columns, (whole + part).alias("taken")))
