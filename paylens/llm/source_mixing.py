"""Mixing of document sources to target weights by weighted fair queueing.

Each source queues its documents in a shuffled order, several times over if
its target asks for repeats. A document's finish time is the number of
source tokens up to its end, divided by the source's target; the mix takes
documents in the order of their finish times until the token budget is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.llm.texts import count_words, group_bits, read_table, running_total, staged

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_REPEATS = 2


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_repeats: int) -> DataFrame:
    """Each source's tokens and target tokens: ``source``, ``source_size``, ``target``.

    Sources take the weights in turn, by code point with null last. The
    budget, ``share`` times all tokens, is divided by weight. No target
    exceeds ``max_repeats`` times its source; what is over goes to the
    others by weight. Works on one row a source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.array(*[F.lit(float(w)) for w in weights])[F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))]
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    # Sources fill up in the order of their room per weight; level is the budget per weight left to each.
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    room = F.col("source_size") * F.lit(float(max_repeats))
    budget = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    filled = F.coalesce(F.sum(room).over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    levels = sources.withColumn("level", (budget - filled) / open_weight).withColumn(
        "full", F.col("level") * F.col("weight") >= room
    )
    # Past the first source that doesn't fill up, the levels only fall.
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(Window.partitionBy())
    target = F.when(F.col("full"), room).otherwise(F.least(room, level * F.col("weight")))
    return levels.select("source", "source_size", target.alias("target"))


def mix_plan(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    max_repeats: int = MAX_REPEATS,
    seed: int = 7,
) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``.

    Rows that agree in ``doc_id`` and ``source`` are one document, taken or
    left together; null is a value like any other. Size is the number of
    words. Documents without words cost nothing: they are taken once if
    their source has a target. The shuffle depends on ids and ``seed``
    alone, so a rerun gives the same mix.
    """
    sizes = count_words(docs.select("doc_id", "source", "text")).groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    sizes = staged(sizes.withColumn("spot", F.xxhash64(F.lit(seed), F.col("doc_id").isNull(), "doc_id", "source")), "mix-sizes")
    bits = group_bits(sizes.count())
    targets = staged(source_targets(sizes, weights, share, max_repeats), "mix-targets")
    queued = running_total(sizes, ["source"], "spot", F.col("size"), bits, "queued")
    same = queued["source"].eqNullSafe(targets["source"])
    queued = queued.join(targets, same).drop(targets["source"])
    turns = queued.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
    finish = (F.col("turn") * F.col("source_size") + F.col("queued")) / F.col("target")
    turns = staged(turns.filter("target > 0").withColumn("finish", finish), "mix-queue")

    # The cut: whole ranges of finish times are totalled first, and only the range the budget ends in is sorted.
    steps = 16 << bits
    turns = turns.withColumn("range", F.least(F.floor(F.col("finish") * steps), F.lit(8 * steps)))
    ranges = turns.groupBy("range").agg(F.sum("size").alias("tokens"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    budget = F.lit(float(share * total))
    ranges = ranges.filter(F.col("before") <= budget)
    last = ranges.orderBy(F.desc("range")).first() or {"range": -1, "before": 0}
    in_order = Window.orderBy("finish", "spot", "turn").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.lit(last["before"]) + F.sum("size").over(in_order)
    ending = turns.filter(F.col("range") == last["range"]).withColumn("reached", reached).filter(F.col("reached") <= budget)
    whole = turns.filter(F.col("range") < last["range"])
    key = ["doc_id", "source", "spot"]
    taken = whole.select(*key).unionByName(ending.select(*key)).groupBy(*key).agg(F.count("*").alias("copies"))
    same = (
        (queued["spot"] == taken["spot"])
        & queued["doc_id"].eqNullSafe(taken["doc_id"])
        & queued["source"].eqNullSafe(taken["source"])
    )
    columns = [queued[c] for c in ("doc_id", "source", "size", "source_size", "target")]
    return queued.join(taken, same, "left").select(*columns, F.coalesce("copies", F.lit(0)).alias("copies"))


def mix_sources(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as the plan takes it (see ``mix_plan``)."""
    plan = mix_plan(docs, **settings).filter("copies > 0")
    plan = plan.select(F.struct("doc_id", "source").alias("_mixed"), F.sequence(F.lit(1), "copies").alias("_copies"))
    same = docs["doc_id"].eqNullSafe(plan["_mixed.doc_id"]) & docs["source"].eqNullSafe(plan["_mixed.source"])
    doc = F.struct(*[docs[c] for c in docs.columns]).alias("doc")
    rows = docs.join(plan, same).select(doc, F.explode(plan["_copies"]))
    return rows.select(*[F.col("doc")[c].alias(c) for c in docs.columns])


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes of it."""
    plan = mix_plan(read_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
