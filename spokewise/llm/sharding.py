"""Spread documents over shards of even size while keeping linked documents together.

Balanced label propagation: every document starts in a hashed shard. In each
round, link groups that are spread over several shards ask for the one that holds most of
them, among those that are not full. A shard takes in whole groups, as many as it has room for; when more ask,
a hash decides which may go. The room grows from round to round, and rounds go on until no group is
spread. Documents without links never move.

A group larger than a shard has to span several. It is dealt into pieces beforehand, each of which starts
as a whole in a shard of its own.

A last step makes the law exact. Documents are numbered by shard, then group,
and the numbering is cut into equal parts, so row counts differ by one at most and
each cut parts one group at most.

The numbering counts documents in small cells first and orders rows only within
a cell. A group too large for one cell has cells of its own, so neither a large shard nor a large
group meets in one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.session import written

GROUP_CELLS = 1024
ROW_CELLS = 64


def _gather(spread: DataFrame, load: list[int], slack: float) -> DataFrame:
    """The shard ``home`` in which each group comes together.

    ``spread``: ``(group, piece, parts)``, where ``parts`` is an array of ``(n, shard)``; ``load``: the rows that
    each shard holds at first. Only sums per pair of shards pass through the driver.
    """
    shards, even = len(load), sum(load) / len(load)
    none = F.lit(None).cast("int")
    state, salt = written(spread.withColumn("home", none), "shard-spread"), 0
    while not (waiting := state.where("home is null")).isEmpty():
        limit = even * (1 + slack * 2**salt)
        salt += 1
        is_open = F.array(*[F.lit(n < limit) for n in load])
        # A hash settles ties, so that no shard is favoured.
        asked = F.array_max(F.transform("parts", lambda p: F.struct(F.get(is_open, p["shard"]), p["n"], F.xxhash64("group", "piece", p["shard"]), p["shard"].alias("shard"))))["shard"]

        def flows(groups: DataFrame, to: Column) -> list:
            parts = groups.select(to.alias("to"), F.explode("parts").alias("part")).where("to != part.shard")
            return parts.groupBy("to", F.col("part.shard").alias("shard")).agg(F.sum("part.n").alias("n")).collect()

        inflow, room = [0] * shards, [limit - n for n in load]
        for to, shard, n in flows(waiting, asked):
            inflow[to] += n
            room[shard] += n
        admit = F.array(*[F.lit(float(min(1.0, max(0.0, r / n)) if n else 1.0)) for r, n in zip(room, inflow)])
        # A hash of group and round in [0, 1) against the admitted part.
        draw = F.pmod(F.xxhash64(F.lit(salt), "group", "piece"), F.lit(1 << 20)) / F.lit(float(1 << 20))
        moved = F.when(draw < F.get(admit, asked), asked)
        state = state.withColumn("round", F.when(F.col("home").isNull(), F.lit(salt))).withColumn("home", F.coalesce("home", moved))
        state = written(state, "shard-round")
        for to, shard, n in flows(state.where(f"round = {salt} and home is not null"), F.col("home")):
            load[to] += n
            load[shard] -= n
    return state.select("group", "piece", "home")


def _number(rows: DataFrame, total: DataFrame) -> DataFrame:
    """Add ``at``: a gapless number from 0 by shard, then group, and ``total``, the number of rows."""
    cells = rows.groupBy("shard", "cell", "row_cell").agg(F.count("*").alias("n"))
    order = Window.partitionBy("shard").orderBy("cell", "row_cell").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shard_start = cells.groupBy("shard").agg(F.sum("n").alias("held")).select("shard", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("shard_start"))
    starts = (
        cells.withColumn("start", F.coalesce(F.sum("n").over(order), F.lit(0)))
        .join(shard_start, "shard")
        .select("shard", "cell", "row_cell", (F.col("start") + F.col("shard_start")).alias("start"))
    )
    in_cell = Window.partitionBy("shard", "cell", "row_cell").orderBy("group", "key")
    return (
        rows.withColumn("rank", F.row_number().over(in_cell) - 1)
        .join(starts, ["shard", "cell", "row_cell"])
        .withColumn("at", F.col("start") + F.col("rank"))
        .crossJoin(F.broadcast(total))
    )


def assign_shards(docs: DataFrame, group: Column, shards: int = 16, slack: float = 0.02) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in each shard) to ``docs``.

    ``group`` names what links documents: rows with an equal value are
    linked, rows where it is NULL to none. Row counts of any two shards differ by one at
    most. An empty table gives no rows; rows that repeat in full keep a slot each. Columns of
    ``docs`` named like the new ones are replaced.
    """
    names = [c for c in docs.columns if c not in ("shard", "slot")]
    # Rows that repeat in full share a key and therefore a cell; the row number keeps them apart.
    rows = docs.select(F.struct(*names).alias("row"), group.alias("group")).withColumn("key", F.xxhash64("row"))
    rows = written(rows.withColumn("shard", F.pmod(F.xxhash64(F.lit(0), "key"), F.lit(shards)).cast("int")), "shard-rows")
    n_rows = rows.count()
    total = rows.agg(F.count("*").alias("total"))
    # At most shards * ROW_CELLS groups are this large.
    least = max(n_rows // (shards * ROW_CELLS), ROW_CELLS)
    large = rows.where(F.col("group").isNotNull()).groupBy("group").agg(F.count("*").alias("held")).where(F.col("held") > least)
    pieces = F.ceil(F.col("held") * shards / n_rows).cast("int") if n_rows else F.lit(1)
    rows = rows.join(F.broadcast(written(large, "shard-large")), "group", "left").withColumn("pieces", F.coalesce(pieces, F.lit(1)))
    rows = rows.withColumn("piece", F.pmod(F.xxhash64(F.lit(-2), "key"), F.col("pieces")).cast("int"))
    own_shard = F.pmod(F.pmod(F.xxhash64("group"), F.lit(shards)) + F.col("piece"), F.lit(shards)).cast("int")
    rows = rows.withColumn("shard", F.when(F.col("pieces") > 1, own_shard).otherwise(F.col("shard")))

    load = [0] * shards
    for shard, n in rows.groupBy("shard").agg(F.count("*")).collect():
        load[shard] = n
    parts = rows.where(F.col("group").isNotNull()).groupBy("group", "piece", "shard").agg(F.count("*").alias("n"))
    spread = parts.groupBy("group", "piece").agg(F.collect_list(F.struct("n", "shard")).alias("parts")).where(F.size("parts") > 1)
    homes = _gather(spread, load, slack)
    unit = F.when(F.col("group").isNull(), F.col("key")).otherwise(F.xxhash64("group", "piece"))
    settled = (
        rows.join(homes, ["group", "piece"], "left")
        .withColumn("shard", F.coalesce("home", "shard"))
        .withColumn("cell", F.when(F.col("held").isNull(), F.pmod(F.xxhash64(unit), F.lit(GROUP_CELLS))).otherwise(unit))
        .withColumn("row_cell", F.when(F.col("held").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(F.lit(-1), "key"), F.lit(ROW_CELLS))).cast("int"))
        .select("row", "key", "group", "shard", "cell", "row_cell")
    )
    numbered = _number(written(settled, "shard-settled"), total)
    # Shard s holds the numbers from ceil(s * total / shards) on.
    return numbered.withColumn("shard", F.expr(f"cast(at * {shards} div total as int)")).select(
        "row.*", "shard", (F.col("at") - F.expr(f"(shard * total + {shards} - 1) div {shards}")).alias("slot")
    )
