"""Shards of near-equal bytes whose documents resemble each other, by a k-d tree over metadata.

The tree starts with one node that holds all documents. A node that stands
for several shards is split at the weighted median of its widest metadata
dimension, until each leaf is one shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.texts import group_bits, read_table, running_total, staged

#: Metadata that places a document; missing columns are left out.
DIMENSIONS = ("lang", "source", "n_chars")
#: Histogram bins of one search step over all nodes together.
BINS = 16_384
#: A coordinate's value takes the upper 31 of 62 bits; the lower 31 part equal values by a hash of the row.
STEPS = 1 << 31
#: Share of a node's bytes by which a cut may miss the median.
TOLERANCE = 0.0005


def _place(docs: DataFrame, dimensions: tuple[str, ...]) -> Column:
    """A document's coordinates. Numbers keep their order; texts are spread by hash; null comes first."""
    kinds = dict(docs.dtypes)
    used = [c for c in dimensions if c in kinds]
    numeric = [c for c in used if kinds[c] != "string"]
    bounds = docs.agg(*[f(F.col(c).cast("double")) for c in numeric for f in (F.min, F.max)]).first() if numeric else ()
    bits = F.pmod(F.xxhash64(F.lit("tie"), "doc_id"), F.lit(STEPS))
    places = []
    for column in used:
        if column in numeric:
            low, high = bounds[2 * numeric.index(column)] or 0.0, bounds[2 * numeric.index(column) + 1] or 0.0
            value = (F.col(column).cast("double") - low) / (high - low or 1.0) * (STEPS - 1)
        else:
            value = F.when(F.col(column).isNotNull(), F.pmod(F.xxhash64(column), F.lit(STEPS)))
        places.append(F.coalesce(F.floor(value).cast("long"), F.lit(0)) * STEPS + bits)
    return F.array(*places, bits * STEPS)


def _descend(rows: DataFrame, cuts: list[tuple]) -> DataFrame:
    """Moves the rows at or beyond their node's cut to the node's right half."""
    if len(cuts) == 1 and cuts[0][0] == 0:  # the root, in which all rows are
        _, dim, cut, right = cuts[0]
        return rows.withColumn("node", F.when(F.col("place")[dim] >= cut, right).otherwise(0))
    sides = rows.sparkSession.createDataFrame(cuts, "node int, _dim int, _cut long, _right int")
    beyond = F.expr("CASE WHEN place[_dim] >= _cut THEN _right ELSE node END")
    return rows.join(F.broadcast(sides), "node", "left").withColumn("node", beyond).drop("_dim", "_cut", "_right")


def _find_cuts(rows: DataFrame, nodes: dict[int, dict]) -> None:
    """Sets each node's ``cut``: the coordinate below which its ``left`` share of the bytes lies.

    Every step totals the bytes in equal bins of the range still in question
    and goes on inside the bin that the share ends in, until that bin is one
    document or within ``TOLERANCE``. The driver gets ``BINS`` rows a step.
    """
    bins = max(8, BINS // len(nodes))
    for node in nodes.values():
        node |= {"low": 0, "width": STEPS * STEPS, "below": 0}
    open_nodes = dict(nodes)
    while open_nodes:
        for node in open_nodes.values():
            node["step"] = -(-node["width"] // bins)
        asked = rows.sparkSession.createDataFrame(
            [(k, n["dim"], n["low"], n["step"]) for k, n in open_nodes.items()], "node int, dim int, low long, step long"
        )
        inside = rows.join(F.broadcast(asked), "node").filter("place[dim] >= low")
        inside = inside.withColumn("bin", F.expr("(place[dim] - low) div step")).filter(F.col("bin") < bins)
        found: dict[int, list] = {k: [] for k in open_nodes}
        for row in inside.groupBy("node", "bin").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect():
            found[row.node].append((row.bin, row.size, row.n))
        for k, node in list(open_nodes.items()):
            goal = node["left"] * node["size"]
            for number, size, n in sorted(found[k]):
                if node["below"] + size >= goal:
                    break
                node["below"] += size
            node["low"], node["width"] = node["low"] + number * node["step"], node["step"]
            if n == 1 or node["step"] == 1 or size <= TOLERANCE * node["size"]:
                # What lies at the median goes where it leaves the sides more even.
                more = node["below"] + size - goal < goal - node["below"]
                node["cut"] = node["low"] + (node["step"] if more else 0)
                del open_nodes[k]


def _grow_tree(rows: DataFrame, shards: int, dimensions: int) -> list[list[tuple]]:
    """The cuts of each level, from ``rows`` that are all in ``node`` 0. A node is named by the first of its shards; a leaf is one shard."""
    parts, levels = {0: shards}, []
    spans = [F.expr(f"max(place[{d}]) - min(place[{d}])").alias(f"d{d}") for d in range(dimensions)]
    while max(parts.values()) > 1:
        nodes = {}
        for row in rows.groupBy("node").agg(F.sum("size").alias("size"), *spans).collect():
            if parts[row.node] > 1:
                widest = max(range(dimensions), key=lambda d: row[f"d{d}"] // STEPS)
                nodes[row.node] = {"dim": widest, "size": row.size, "left": parts[row.node] // 2 / parts[row.node]}
        if not nodes:
            break
        _find_cuts(rows, nodes)
        levels.append([(k, n["dim"], n["cut"], k + parts[k] // 2) for k, n in nodes.items()])
        rows = _descend(rows, levels[-1])
        halves = [(k, n // 2, n - n // 2) for k, n in parts.items() if n > 1]
        parts = {k: 1 for k, n in parts.items() if n == 1} | {
            first: n for k, left, right in halves for first, n in ((k, left), (k + left, right))
        }
    return levels


def shard_documents(docs: DataFrame, shards: int = 16, dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, the document's place in its shard (gapless from 0).

    Shards hold near-equal bytes: a text's UTF-8 bytes (null: none) plus one
    for each document. Equal rows may stand in any order. Columns named
    ``shard`` or ``slot`` are replaced. With fewer documents than shards,
    some shards stay empty.
    """
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    place = _place(docs, dimensions)
    rows = docs.select(
        F.struct(*columns).alias("doc"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        place.alias("place"),
        F.xxhash64(F.lit("slot"), "doc_id").alias("spot"),
    )
    rows = rows.withColumn("node", F.lit(0))
    points = staged(rows.select("size", "place", "node"), "shard-points")
    for cuts in _grow_tree(points, shards, len([c for c in dimensions if c in columns]) + 1):
        rows = _descend(rows, cuts)
    counted = running_total(rows, ["node"], "spot", F.lit(1), group_bits(points.count()), "slot")
    return counted.select(
        *[F.col("doc")[c].alias(c) for c in columns],
        F.col("node").alias("shard"),
        (F.col("slot") - 1).cast("long").alias("slot"),
    )


def document_shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size, checksum and place in 16 shards of near-equal bytes."""
    docs = read_table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        "doc_id",
        *[c for c in DIMENSIONS if c in docs.columns],
        "text",
    )
    return shard_documents(sized).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
