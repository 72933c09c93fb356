"""Documents whose word shingles mostly agree, by a blocked product of sparse matrices.

Documents are the rows of a matrix, word shingles its columns. The product
of the matrix with itself holds the size of every overlap. It is computed in
blocks, and only where a link is possible:

* Equal rows are one row. Blocks of columns tell which shingles several rows
  have; a row with too few of them for its size can't be linked and is left out.
* Two linked rows share one of their rarest shingles (how many must be looked
  at follows from their sizes). So rows without such a chain between them
  fall into different blocks.
* Within a block, overlaps of a row with all others are added up at once.
  Rows that are found linked needn't be compared with each other.

A chain of rows that is too large for one block is cut into several. All of
them get some common rows, which joins what belongs together. What is still
apart from the largest group is then compared with all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.components import connected_components
from paylens.llm.texts import LOWER, group_bits, read_table, running_total, slices, staged, texts_of, word_hashes

SHINGLE_WORDS = 5
#: Rows are linked if their overlap has at least so many percent of their union.
SIMILARITY = 80
#: Shingles that a block of columns holds on average, and a block of rows at most.
COLUMN_BLOCK, ROW_BLOCK = 2_000_000, 2_000_000
#: Shingles of the rows that all blocks of one chain have in common.
COMMON_ROWS = 100_000
#: Bytes of a shingle's hash that are compared; its number of rows takes two more.
HASH_BYTES = 6
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_SCHEMA = "sets array<long>, sizes array<int>, counts array<int>, columns binary"


def shingle_sets(texts: list[bytes], length: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The distinct hashes of each text's shingles; a text of fewer words is one shingle, if it has any."""
    words, starts = word_hashes([text.translate(LOWER) for text in texts])
    words, found = words.astype(np.uint64), []
    for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
        size = min(length, end - start)
        total = np.zeros(end - start - size + 1 if size else 0, np.uint64)
        for i in range(size):
            total = (total ^ (total >> np.uint64(29))) * _ODD + words[start + i : start + i + len(total)]
        found.append(np.unique((total ^ (total >> np.uint64(32))) * _ODD))
    return found


def _digest(shingles: np.ndarray) -> int | None:
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64)) if len(shingles) else None


def _dealt(keys: np.ndarray, rows: np.ndarray, sets: np.ndarray, sizes: np.ndarray, columns: np.ndarray, width: int) -> list[pa.Array]:
    """Matrix entries dealt by key: per key its sets, their sizes and numbers of entries, and the packed columns.

    ``rows`` ascends and gives each entry's place in ``sets`` and ``sizes``.
    """
    order = np.argsort(keys, kind="stable")
    keys, rows = keys[order], rows[order]
    data = np.ascontiguousarray(columns[order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width])
    begins = np.flatnonzero(np.diff(keys, prepend=-1).astype(bool) | np.diff(rows, prepend=-1).astype(bool))
    used, first = np.unique(keys[begins], return_index=True)
    offsets = pa.array(np.append(first, len(begins)), pa.int32())
    counts = np.diff(np.append(begins, len(keys)))
    lists = [(sets[rows[begins]], pa.int64()), (sizes[rows[begins]], pa.int32()), (counts, pa.int32())]
    ends = (np.append(begins[first], len(keys)) * width).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(used), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    return [pa.array(used, pa.int32()), *(pa.ListArray.from_arrays(offsets, pa.array(v, kind)) for v, kind in lists), packed]


def _entries(block: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What ``_dealt`` packed: sets, sizes, numbers of entries, and columns."""
    sets, sizes, counts = (block.column(c).combine_chunks().flatten().to_numpy() for c in ("sets", "sizes", "counts"))
    data = np.frombuffer(b"".join(block.column("columns").to_pylist()), np.uint8).reshape(-1, width)
    columns = np.zeros((len(data), 8), np.uint8)
    columns[:, :width] = data
    return sets, sizes, counts, columns.view("<u8").reshape(-1)


def _fingerprints(docs: DataFrame, length: int) -> DataFrame:
    """Each row's ``doc_id``, ``n_shingles`` and ``set``, a digest of its shingles (null without any)."""
    schema = docs.select("doc_id", F.lit(0).cast("long").alias("n_shingles"), F.lit(None).cast("long").alias("set")).schema

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = shingle_sets(texts_of(batch.column("text")), length)
            columns = [pa.array(map(len, found), pa.int64()), pa.array(map(_digest, found), pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], schema.names)

    return docs.select("doc_id", "text").mapInArrow(compute, schema)


def linkable_sets(docs: DataFrame, blocks: int, length: int, similarity: int) -> DataFrame:
    """The sets of which other sets have enough shingles: ``set``, ``size`` and ``columns``, the shared shingles.

    A shingle's number begins with the number of sets that have it, so the rarest come first.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 16_000_000):
            found = {_digest(s): s for s in shingle_sets(texts_of(batch.column(0)), length) if len(s)}
            if found:
                sizes = np.array([len(s) for s in found.values()])
                columns, rows = np.concatenate(list(found.values())), np.repeat(np.arange(len(found)), sizes)
                block = ((columns >> np.uint64(16)) % np.uint64(blocks)).astype(np.int64)
                dealt = _dealt(block, rows, np.array(list(found)), sizes, columns, HASH_BYTES)
                yield pa.RecordBatch.from_arrays(dealt, ["block", "sets", "sizes", "counts", "columns"])

    def share(block: pa.Table) -> pa.Table:
        sets, sizes, counts, columns = _entries(block, HASH_BYTES)
        # Several tasks may have sent the same set.
        once = np.zeros(len(sets), bool)
        once[np.unique(sets, return_index=True)[1]] = True
        rows = np.repeat(np.arange(len(sets)), counts)
        columns, rows = columns[once[rows]], rows[once[rows]]
        _, which, times = np.unique(columns, return_inverse=True, return_counts=True)
        shared = times[which] > 1
        times = np.minimum(times[which[shared]], (1 << 15) - 1).astype(np.uint64)
        columns, rows = columns[shared] | times << np.uint64(8 * HASH_BYTES), rows[shared]
        part = (sets.view(np.uint64) % np.uint64(blocks)).astype(np.int64)[rows]
        return pa.Table.from_arrays(_dealt(part, rows, sets, sizes, columns, 8), ["part", "sets", "sizes", "counts", "columns"])

    def gather(part: pa.Table) -> pa.Table:
        sets, sizes, counts, columns = _entries(part, 8)
        sets, first, which = np.unique(sets, return_index=True, return_inverse=True)
        sizes, rows = sizes[first].astype(np.int64), np.repeat(which, counts)
        enough = 100 * np.bincount(rows, minlength=len(sets)) >= similarity * sizes
        columns, rows = columns[enough[rows]], rows[enough[rows]]
        columns = columns[np.lexsort((columns, rows))].astype(np.int64)
        offsets = np.append(0, np.cumsum(np.bincount(rows, minlength=len(sets))[enough]))
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(columns))
        return pa.Table.from_arrays([pa.array(sets[enough]), pa.array(sizes[enough]), lists], ["set", "size", "columns"])

    dealt = docs.select("text").mapInArrow(deal, f"block int, {_BLOCK_SCHEMA}")
    shared = dealt.groupBy("block").applyInArrow(share, f"part int, {_BLOCK_SCHEMA}")
    return shared.groupBy("part").applyInArrow(gather, "set long, size long, columns array<long>")


class Overlaps:
    """A block of rows, ready to count how many columns one row shares with each other one."""

    def __init__(self, sizes: np.ndarray, lists: pa.ListArray, similarity: int) -> None:
        counts = lists.value_lengths().to_numpy()
        self.sizes, self.similarity, self.ends = sizes, similarity, np.append(0, np.cumsum(counts))
        _, self.columns = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        self.rows = np.repeat(np.arange(len(counts)), counts)[np.argsort(self.columns, kind="stable")]
        self.starts = np.append(0, np.cumsum(np.bincount(self.columns)))

    def linked_to(self, row: int) -> np.ndarray:
        """Whether each row's overlap with ``row`` is large enough for both their sizes."""
        mine = self.columns[self.ends[row] : self.ends[row + 1]]
        lengths = self.starts[mine + 1] - self.starts[mine]
        places = np.repeat(self.starts[mine] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        overlap = np.bincount(self.rows[places], minlength=len(self.sizes))
        return (100 + self.similarity) * overlap >= self.similarity * (self.sizes + self.sizes[row])

    def leave_out(self, gone: np.ndarray) -> None:
        """Counts no more overlaps with the rows that are ``gone``."""
        kept = ~gone[self.rows]
        self.starts, self.rows = np.append(0, np.cumsum(kept))[self.starts], self.rows[kept]

    def spanning_links(self) -> Iterator[tuple[int, int]]:
        """Links that join all linked rows, fewer than there are rows."""
        apart, counted = np.ones(len(self.sizes), bool), len(self.sizes)
        for first in range(len(self.sizes)):
            waiting = [first] if apart[first] else []
            apart[waiting] = False
            while waiting:
                row = waiting.pop()
                near = np.flatnonzero(self.linked_to(row) & apart).tolist()
                apart[near] = False
                waiting += near
                yield from ((row, other) for other in near)
                if 2 * (left := int(apart.sum())) < counted:
                    self.leave_out(~apart)
                    counted = left


def _links_within(rows: DataFrame, similarity: int) -> DataFrame:
    """Links between the sets of each ``task``."""

    def link(task: pa.Table) -> pa.Table:
        task = task.combine_chunks()
        sets = task.column("set").to_numpy()
        overlaps = Overlaps(task.column("size").to_numpy(), task.column("columns").chunk(0), similarity)
        links = np.array(list(overlaps.spanning_links()), np.int64).reshape(-1, 2)
        return pa.table({"a": sets[links[:, 0]], "b": sets[links[:, 1]]})

    return rows.groupBy("task").applyInArrow(link, "a long, b long")


def _links_to_rest(rows: DataFrame, similarity: int) -> DataFrame:
    """In each ``task``, links of the sets marked as ``rest`` to other sets, one for each other ``root``."""

    def link(task: pa.Table) -> pa.Table:
        task = task.combine_chunks()
        roots, rest = task.column("root").to_numpy(), task.column("rest").to_numpy()
        overlaps = Overlaps(task.column("size").to_numpy(), task.column("columns").chunk(0), similarity)
        links = [(roots[row], other) for row in np.flatnonzero(rest) for other in np.unique(roots[overlaps.linked_to(row)])]
        links = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return rows.groupBy("task").applyInArrow(link, "a long, b long")


def _in_blocks(rows: DataFrame, count: int, name: str) -> DataFrame:
    """``rows`` with the number (``name``) of a block in their ``chain``, and the ``total`` of shingles up to them."""
    rows = running_total(rows.withColumn("place", F.xxhash64("set")), ["chain"], "place", F.col("shared"), group_bits(count), "total")
    return rows.withColumn(name, F.floor((F.col("total") - 1) / ROW_BLOCK)).drop("place")


def link_sets(sets: DataFrame, similarity: int) -> DataFrame:
    """``node`` and ``root`` of all sets that are linked with others; ``sets`` is what ``linkable_sets`` returns."""
    least = F.ceil(F.col("size") * similarity / 100)
    shared = F.size("columns")
    rarest = F.slice("columns", F.lit(1), (shared - least + 1).cast("int"))
    rare = sets.select("set", F.explode(rarest).alias("column"))
    stars = rare.groupBy("column").agg(F.min("set").alias("hub"), F.count("*").alias("n")).filter("n > 1")
    chains = connected_components(rare.join(stars, "column").select("set", "hub").distinct())
    members = sets.select("set", shared.cast("long").alias("shared")).join(chains.withColumnRenamed("node", "set"), "set")
    members = staged(members.withColumnRenamed("root", "chain"), "chained-sets")
    count, total = members.agg(F.count("*"), F.coalesce(F.sum("shared"), F.lit(0))).first()
    members = staged(_in_blocks(members, count, "block"), "blocked-sets")
    long_chains = members.groupBy("chain").agg(F.max("block").alias("last")).filter("last > 0")
    members = members.join(long_chains, "chain", "left")
    # Short chains share tasks.
    own, packed = F.xxhash64("chain", "block"), F.pmod("chain", F.lit(total // ROW_BLOCK + 1))
    common = members.filter(F.col("total") <= COMMON_ROWS).withColumn("block", F.explode(F.expr("sequence(1, last)")))
    tasks = members.select("set", F.when(F.col("last") > 0, own).otherwise(packed).alias("task"))
    links = staged(_links_within(tasks.union(common.select("set", own)).join(sets, "set"), similarity), "set-links")
    roots = connected_components(links)
    if long_chains.isEmpty():
        return roots

    cut = members.filter("last > 0").join(roots.withColumnRenamed("node", "set"), "set", "left")
    cut = staged(cut.withColumn("root", F.coalesce("root", "set")).drop("total"), "cut-chains")
    largest = cut.groupBy("chain", "root").agg(F.count("*").alias("n")).groupBy("chain").agg(F.max_by("root", F.struct("n", "root")).alias("main"))
    rest = _in_blocks(cut.join(largest, "chain").filter("root != main").drop("main"), count, "part")
    rest = staged(rest, "rest-of-chains")
    parts = rest.groupBy("chain").agg(F.max("part").alias("parts"))
    task = F.xxhash64("chain", "part", "block").alias("task")
    ours = rest.withColumn("block", F.explode(F.expr("sequence(0, last)"))).select("set", "root", task, F.lit(True).alias("rest"))
    theirs = cut.join(parts, "chain").withColumn("part", F.explode(F.expr("sequence(0, parts)"))).select("set", "root", task, F.lit(False).alias("rest"))
    more = _links_to_rest(ours.union(theirs).join(sets, "set"), similarity)
    return connected_components(links.union(more))


def shingle_groups(docs: DataFrame, length: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Every row's ``doc_id``, ``n_shingles`` and ``component_id``, the least ``doc_id`` that links lead to.

    Rows are linked if the distinct ``length``-word shingles that they share
    are at least ``similarity`` percent of those that either has. A text of
    fewer words is one shingle. Null and empty texts have none and are linked
    with nothing. Repeated rows come back repeated. Shingles are compared by
    48-bit hashes, whole sets by 64-bit ones.
    """
    if not 1 <= similarity <= 100:
        raise ValueError("similarity must be 1 to 100 percent")
    prints = staged(_fingerprints(docs, length), "shingle-prints")
    blocks = (prints.agg(F.sum("n_shingles")).first()[0] or 0) // COLUMN_BLOCK + 8
    sets = staged(linkable_sets(docs, blocks, length, similarity), "linkable-sets")
    roots = link_sets(sets, similarity)
    firsts = prints.filter("set IS NOT NULL").groupBy("set").agg(F.min("doc_id").alias("first"))
    rooted = firsts.join(roots.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    ids = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(ids, "root").select("set", "component_id")
    return prints.join(groups, "set", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def shingle_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies by five-word shingles."""
    return shingle_groups(read_table(spark, folder, "documents"))
