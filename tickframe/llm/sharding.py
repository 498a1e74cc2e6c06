"""Shards of near equal bytes from a k-d tree over document metadata.

Each node of the tree is cut at the weighted median of its widest dimension
until a leaf holds the bytes of one shard, so a shard holds documents with
similar metadata. Medians come from byte sums over cells of a dimension, so
growing the tree shuffles sums and never rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.tables import stored
from tickframe.sources.tables import read_table

#: A group of equal texts that no shard can hold is cut into parts of this share of a shard.
PART_SHARE = 0.05
#: Documents above this share of a shard are placed first; the small ones then even out the cut.
HEAVY_SHARE = 0.01
#: Source, language and length.
DIMENSIONS = 3
#: Steps in which a cut is sought along a dimension, and again among the hashes of what shares one step.
CELLS = 4096


def running_totals(df: DataFrame, group: str, order: list[str], totals: dict[str, Column]) -> DataFrame:
    """Add to each row the sums over the earlier rows of its ``group``, named by ``totals``.

    Rows are ranged by ``group`` and ``order``, which should identify a row.
    Each partition sums its own rows; what went before them is one row per
    partition and group, few enough to broadcast.
    """
    weighed = df.select("*", *[w.alias(f"_w_{k}") for k, w in totals.items()])
    ranged = stored(weighed.repartitionByRange(group, *order).withColumn("_part", F.spark_partition_id()), "ranged")
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy(group, "_part").agg(*[F.sum(f"_w_{k}").alias(f"_s_{k}") for k in totals])
    parts = parts.select(group, "_part", *[F.coalesce(F.sum(f"_s_{k}").over(earlier), F.lit(0)).alias(f"_b_{k}") for k in totals])
    within = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return ranged.join(F.broadcast(parts), [group, "_part"]).select(
        *df.columns, *[(F.col(f"_b_{k}") + F.coalesce(F.sum(f"_w_{k}").over(within), F.lit(0))).alias(k) for k in totals]
    )


def describe(documents: DataFrame) -> DataFrame:
    """Each row's size, checksum, text hash and metadata dimensions, all scaled to 0 to 1 or close to it.

    A null text counts as empty; missing metadata count as 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    dims = [
        F.crc32(F.col("source").cast("string")) / float(1 << 32),
        F.crc32(F.col("lang").cast("string")) / float(1 << 32),
        F.log2(size) / 32,
    ]
    return documents.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), size.alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"), F.array(*[F.coalesce(d, F.lit(0.0)) for d in dims]).alias("at"),
    )


def split_nodes(units: DataFrame, leaves: dict[int, int]) -> tuple[DataFrame, dict[int, int]]:
    """Cut every node that stands for several shards in two, by bytes, along its widest dimension.

    A node is named by its first shard, and ``leaves`` holds its number of
    shards. Medians come from sums over cells: first over cells of the
    dimension, then over hashes within the cell that holds the median. Only
    one row per node reaches the driver. Heavy units are cut by themselves,
    and the light ones then even out what they leave uneven.
    """
    count = sum(leaves.values())
    lefts = {node: n // 2 for node, n in leaves.items() if n > 1}

    def of_node(values: dict[int, float], default: float) -> Column:
        return F.lit([values.get(node, default) for node in range(count)])[F.col("node")]

    dims, size = range(DIMENSIONS), F.col("size")
    means = [F.sum(size * F.col("at")[d]) / F.sum("size") for d in dims]
    squares = [F.sum(size * F.col("at")[d] * F.col("at")[d]) / F.sum("size") for d in dims]
    widest = F.greatest(*[F.struct((squares[d] - means[d] * means[d]).alias("spread"), F.lit(d).alias("d")) for d in dims])["d"]
    open_units = units.where(of_node({node: 1 for node in lefts}, 0) == 1)
    nodes = open_units.groupBy("node").agg(
        widest.alias("widest"), F.sum("size").alias("bytes"), F.sum(F.when(F.col("heavy"), size).otherwise(0)).alias("heavy"),
    ).collect()
    cell = F.floor(F.col("at")[of_node({n.node: n.widest for n in nodes}, 0)] * CELLS)
    goals = {n.node: float(n.bytes) * lefts[n.node] / leaves[n.node] for n in nodes}

    heavy_goals = {n.node: float(n.heavy) * lefts[n.node] / leaves[n.node] for n in nodes}
    heavy = _sums_up_to(open_units.where("heavy"), cell * CELLS + F.col("tie"))
    heavy = _last_before(heavy, F.col("before") + F.col("bytes") / 2 < of_node(heavy_goals, 0.0))
    goals = {node: goal - (heavy[node].total if node in heavy else 0) for node, goal in goals.items()}
    light = open_units.where("not heavy")
    cells = _last_before(_sums_up_to(light, cell), F.col("before") <= of_node(goals, 0.0))
    cut_cell = of_node({node: cut.place for node, cut in cells.items()}, -1)
    goals = {node: goals[node] - cut.before for node, cut in cells.items()}
    ties = _last_before(_sums_up_to(light.where(cell == cut_cell), F.col("tie")), F.col("before") + F.col("bytes") / 2 < of_node(goals, 0.0))

    goes_left = F.when(F.col("heavy"), cell * CELLS + F.col("tie") <= of_node({node: cut.place for node, cut in heavy.items()}, -1)).otherwise(
        (cell < cut_cell) | ((cell == cut_cell) & (F.col("tie") <= of_node({node: cut.place for node, cut in ties.items()}, -1)))
    )
    step = of_node(lefts, 0)
    grown = {node: n for node, n in leaves.items() if n == 1}
    for node, left in lefts.items():
        grown |= {node: left, node + left: leaves[node] - left}
    return stored(units.withColumn("node", F.when(goes_left, F.col("node")).otherwise(F.col("node") + step)), "units"), grown


def _sums_up_to(units: DataFrame, place: Column) -> DataFrame:
    """The bytes of each node at each ``place``, and those ``before`` it."""
    sums = units.groupBy("node", place.alias("place")).agg(F.sum("size").alias("bytes"))
    return sums.withColumn("before", F.sum("bytes").over(Window.partitionBy("node").orderBy("place")) - F.col("bytes"))


def _last_before(sums: DataFrame, left: Column) -> dict[int, Row]:
    """For each node with places where ``left`` holds: the last such place, the bytes before it, and the total with it."""
    found = sums.where(left).groupBy("node").agg(
        F.max("place").alias("place"), F.max("before").alias("before"), F.sum("bytes").alias("total"),
    )
    return {row.node: row for row in found.collect()}


def shard_by_bytes(documents: DataFrame, shards: int) -> DataFrame:
    """Assign every row to one of ``shards`` shards of near equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes and 1), ``text_crc32``, ``shard``
    and ``slot``, the row's gapless place in its shard in order of ``doc_id``.
    Rows with equal texts share a shard unless they would fill more than one.
    An empty table gives an empty result.
    """
    rows = stored(describe(documents), "rows")
    total = rows.agg(F.sum("size")).first()[0] or 0
    shard_bytes = total / shards
    # Groups of more than a shard: fewer than there are shards.
    large = rows.groupBy("text_hash").agg(F.sum("size").alias("group_bytes")).where(F.col("group_bytes") > shard_bytes)
    parts = F.ceil(F.col("group_bytes") / max(1.0, PART_SHARE * shard_bytes))
    rows = stored(
        rows.join(F.broadcast(large), "text_hash", "left")
        .withColumn("part", F.coalesce(F.pmod(F.xxhash64("doc_id", "row"), parts), F.lit(0)).cast("long")).drop("group_bytes"),
        "rows",
    )
    units = rows.groupBy("text_hash", "part").agg(F.sum("size").alias("size"), F.array(*[F.min(F.col("at")[d]) for d in range(DIMENSIONS)]).alias("at"))
    units = stored(units.withColumns({
        "heavy": F.col("size") > HEAVY_SHARE * shard_bytes, "tie": F.pmod(F.xxhash64("text_hash", "part"), F.lit(CELLS)), "node": F.lit(0),
    }), "units")
    leaves = {0: shards}
    while len(leaves) < shards:
        units, leaves = split_nodes(units, leaves)
    placed = rows.join(units.select("text_hash", "part", F.col("node").alias("shard")), ["text_hash", "part"])
    return running_totals(placed.select("doc_id", "row", "size", "text_crc32", "shard"), "shard", ["doc_id", "row"], {"slot": F.lit(1).cast("long")}).drop("row")


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Place all documents in 16 shards of near equal bytes."""
    placed = shard_by_bytes(read_table(spark, data_dir, "documents"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
