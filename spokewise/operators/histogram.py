"""Equal-width histogram with empty bins kept."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.session import written


def equal_width_histogram(df: DataFrame, value: str, bins: int, out: str = "count") -> DataFrame:
    """Counts of ``value`` in ``bins`` equal-width bins over its range.

    Bin ``b`` (0-based) covers ``[lo + b*w, lo + (b+1)*w)`` and the last bin
    also holds the maximum. When all values are equal the range is widened by
    0.5 on each side. Empty bins appear with 0; with no values there are no
    rows. The range is one global aggregate; rows are then binned against it
    as scalar subqueries and counted with a partial aggregate. The values are
    written out first, so what they come from is computed once.
    """
    df = written(df.select(value), "histogram-values")
    v = F.col(value)
    rng = df.agg(F.min(v).alias("_min"), F.max(v).alias("_max")).where(F.col("_min").isNotNull())
    rng = rng.select(
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).cast("double").alias("_lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).cast("double").alias("_hi"),
    )
    # The range enters the per-row expression as scalar subqueries, computed once.
    lo, hi = rng.select("_lo").scalar(), rng.select("_hi").scalar()
    binned = df.where(v.isNotNull()).select(
        F.least(F.floor((v - lo) * bins / (hi - lo)), F.lit(bins - 1)).cast("int").alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias(out))
    spine = rng.select(
        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"), "_lo", "_hi"
    ).select(
        "bin",
        (F.col("_lo") + F.col("bin") * (F.col("_hi") - F.col("_lo")) / bins).alias("lower"),
        F.when(F.col("bin") == bins - 1, F.col("_hi"))
        .otherwise(F.col("_lo") + (F.col("bin") + 1) * (F.col("_hi") - F.col("_lo")) / bins)
        .alias("upper"),
    )
    return (
        spine.join(counts, "bin", "left")
        .select("bin", "lower", "upper", F.coalesce(F.col(out), F.lit(0)).cast("bigint").alias(out))
    )
