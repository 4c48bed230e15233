"""Mix documents from several sources to target weights, spread exactly over output shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.sources.tables import materialize, read_table

#: Blocks that each source is cut into by hash.
BLOCKS = 1024
#: Most copies of a document in the mix.
EPOCHS = 3
#: Rows of block plan up to which it is broadcast; beyond, it is joined by shuffle.
BROADCAST_ROWS = 1_000_000


def source_targets(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Share the total size among the sources by weight, each up to EPOCHS times its own size.

    What a source cannot take goes to the others by weight, until none is above
    its limit. `sizes` has source and source_size, `weights` source and weight.
    A source without a weight gets nothing. Uses one row per source.

    Sorted by limit per unit of weight, the sources at their limit come first. The
    share per unit of weight that is left for the rest grows while sources that
    reach their limit are set aside, and falls after that, so its maximum is the
    final one.
    """
    rows = sizes.join(weights.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    rows = rows.drop("_source").where("weight > 0").withColumn("limit", EPOCHS * F.col("source_size"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    share = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    rows = rows.withColumn("share", F.greatest(share, F.lit(0.0)))
    target = F.least(F.col("limit").cast("double"), F.col("weight") * F.max("share").over(everything))
    return rows.select("source", "source_size", "weight", target.alias("target"))


#: Walks through a source's blocks in permuted order and picks each that still fits. At the
#: end, one more block is picked if that brings the sum nearer to the target.
_PICK = """
aggregate(
    blocks,
    struct(rest AS free, CAST(array() AS array<bigint>) AS picked),
    (taken, b) -> IF(
        b.block_size <= taken.free,
        struct(taken.free - b.block_size AS free, concat(taken.picked, array(b.block)) AS picked),
        taken
    ),
    taken -> concat(taken.picked, transform(
        filter(
            array(array_min(transform(
                filter(blocks, b -> NOT array_contains(taken.picked, b.block)),
                b -> struct(abs(b.block_size - taken.free) AS off, b.block AS block)
            ))),
            last -> last.off < taken.free
        ),
        last -> last.block
    ))
)
"""


def _drawn_blocks(blocks: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Copies of each block: whole rounds through the source, then permuted blocks that fit below the target."""
    listed = F.struct(F.xxhash64(F.lit(seed), "block").alias("place"), "block", "block_size")
    rows = blocks.groupBy("source").agg(F.sort_array(F.collect_list(listed)).alias("blocks"))
    rows = rows.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rows = rows.withColumn("rounds", rounds)
    rows = rows.withColumn("rest", F.col("target") - F.col("rounds") * F.col("source_size"))
    last = F.when(F.col("rounds") < EPOCHS, F.expr(_PICK)).otherwise(F.array().cast("array<bigint>"))
    rows = rows.withColumn("last", last).select("source", "rounds", "last", F.explode("blocks.block").alias("block"))
    copies = F.col("rounds") + F.array_contains("last", F.col("block")).cast("int")
    return rows.select("source", "block", copies.alias("copies"))


#: Splits a node's quotas: walks through all its block draws, and sends each left with the
#: chance (draws still needed on the left) / (draws not seen yet). The left counts then follow
#: the multivariate hypergeometric distribution and sum to exactly the size asked for.
_SPLIT = """
aggregate(
    transform(quotas, (quota, i) -> struct(quota, i)),
    struct(size_left AS need, total AS rest, CAST(array() AS array<bigint>) AS counts),
    (node, s) -> aggregate(
        filter(sequence(0L, s.quota), j -> j > 0),
        struct(node.need AS need, node.rest AS rest, 0L AS taken),
        (urn, j) -> IF(
            pmod(xxhash64({seed}, low, high, s.i, j), 1L << 52) / CAST(1L << 52 AS double) * urn.rest < urn.need,
            struct(urn.need - 1 AS need, urn.rest - 1 AS rest, urn.taken + 1 AS taken),
            struct(urn.need AS need, urn.rest - 1 AS rest, urn.taken AS taken)
        ),
        urn -> struct(urn.need AS need, urn.rest AS rest, concat(node.counts, array(urn.taken)) AS counts)
    ),
    node -> node.counts
)
"""


def _shard_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Split the sources' block quotas among shards, halving the range of shards at each level.

    `quotas` has source and quota; the result has source, shard and the
    half-open range of the source's draws that goes to the shard.
    """
    listed = F.array_sort(F.collect_list(F.struct(F.col("source").isNull().alias("none"), "source", "quota")))
    nodes = quotas.agg(listed.alias("sources")).select(
        "sources", F.lit(0).alias("low"), F.lit(shards).alias("high"), F.col("sources.quota").alias("quotas")
    )
    width = shards
    while width > 1:
        nodes = nodes.withColumn("total", F.expr("aggregate(quotas, 0L, (a, b) -> a + b)"))
        nodes = nodes.withColumn("middle", F.expr("CAST((low + high) DIV 2 AS int)"))
        nodes = nodes.withColumn("size_left", F.expr("total * (middle - low) DIV (high - low)"))
        nodes = materialize(nodes.withColumn("left", F.expr(_SPLIT.format(seed=seed))))
        right = F.expr("transform(quotas, (q, i) -> q - left[i])")
        halves = F.array(
            F.struct("low", F.col("middle").alias("high"), F.col("left").alias("quotas")),
            F.struct(F.col("middle").alias("low"), "high", right.alias("quotas")),
        )
        nodes = nodes.select("sources", F.explode(halves).alias("half")).select("sources", "half.*")
        nodes = nodes.where("low < high")
        width = -(-width // 2)
    counts = nodes.select(
        F.col("low").alias("shard"), F.explode(F.arrays_zip("sources", "quotas")).alias("part")
    ).select(F.col("part.sources.source").alias("source"), "shard", F.col("part.quotas").alias("quota"))
    end = F.sum("quota").over(Window.partitionBy("source").orderBy("shard"))
    return counts.select("source", "shard", (end - F.col("quota")).alias("first"), end.alias("end"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, shards: int = 16, seed: int = 17, source: str = "source"
) -> DataFrame:
    """Add to every document which shards of the mix it goes to.

    The mix is as large as the input, in words. Each source's part follows its
    weight, but no document is taken more than EPOCHS times. New columns: _size (words),
    _source_size, _target and _shards, the shard of each copy (empty: not taken).
    `docs` needs doc_id and text, `weights` has source and weight. A null source is
    a source like any other; a source without a weight is not taken.

    Each source is cut into BLOCKS blocks by hash, and takes whole blocks, in
    permuted order, as long as they fit below its target, and a last one if that ends nearer. The number of block draws per source is
    then split recursively among the shards, so that every shard is a random part
    of the mix and the quotas add up exactly. Only per-block sums are shuffled.
    """
    sized = docs.withColumns(
        {
            "_size": F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint"),
            "_block": F.pmod(F.xxhash64("doc_id", "text"), F.lit(BLOCKS)),
        }
    )
    blocks = materialize(
        sized.groupBy(F.col(source).alias("source"), F.col("_block").alias("block")).agg(
            F.sum("_size").alias("block_size")
        )
    )
    sizes = blocks.groupBy("source").agg(F.sum("block_size").alias("source_size"))
    targets = materialize(source_targets(sizes, weights))
    drawn = materialize(_drawn_blocks(blocks, targets, seed))

    quotas = drawn.groupBy("source").agg(F.sum("copies").alias("quota"))
    ranges = _shard_quotas(quotas, shards, seed).where("first < end")
    places = ranges.select("source", "shard", F.explode(F.expr("sequence(first, end - 1)")).alias("place"))
    copies = drawn.where("copies > 0").select("source", "block", F.explode(F.expr("sequence(1, copies)")).alias("copy"))
    order = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "copy", "block"), "block", "copy")
    copies = copies.withColumn("place", (F.row_number().over(order) - 1).cast("bigint"))
    same = copies["source"].eqNullSafe(places["source"]) & (copies["place"] == places["place"])
    taken = copies.join(places, same).groupBy(copies["source"], "block").agg(
        F.sort_array(F.collect_list("shard")).alias("_shards")
    )
    plan = blocks.select("source", "block").join(
        targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")), "left"
    )
    plan = plan.select(
        F.col("source").alias("_plan_source"),
        F.col("block").alias("_plan_block"),
        F.col("source_size").alias("_source_size"),
        F.col("target").alias("_target"),
    )
    same = F.col("_plan_source").eqNullSafe(F.col("source")) & (F.col("_plan_block") == F.col("block"))
    plan = materialize(plan.join(taken, same, "left").drop("source", "block"))
    if plan.count() <= BROADCAST_ROWS:
        plan = F.broadcast(plan)
    same = sized[source].eqNullSafe(plan["_plan_source"]) & (F.col("_block") == F.col("_plan_block"))
    mixed = sized.join(plan, same, "left").drop("_plan_source", "_plan_block", "_block")
    none = F.array().cast("array<int>")
    return mixed.withColumn("_shards", F.coalesce("_shards", none))


def mix(docs: DataFrame, weights: DataFrame, shards: int = 16, seed: int = 17) -> DataFrame:
    """The mixed documents themselves: each copy a row, shards apart, in random order within each shard."""
    drawn = plan_mix(docs, weights, shards, seed).select(*docs.columns, F.posexplode("_shards").alias("_copy", "_shard"))
    shuffled = drawn.repartition(shards, "_shard").sortWithinPartitions(
        "_shard", F.xxhash64(F.lit(seed), "doc_id", "_copy", "text")
    )
    return shuffled.select(*docs.columns)


def cycling_weights(docs: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, repeating, over the sources in order of code points, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return docs.select("source").distinct().select("source", (F.row_number().over(order) - 1).alias("n")).select(
        "source", (F.col("n") % 3 + 1).alias("weight")
    )


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored document: its size, its source's size and target, and the words that the mix takes from it."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "source")
    return plan_mix(docs, cycling_weights(docs)).select(
        "doc_id",
        F.col("_size").alias("size"),
        F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        (F.col("_size") * F.size("_shards")).alias("taken"),
    )
