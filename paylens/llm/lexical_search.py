"""Ranked search: the documents that hold an item's words most, by exact whole-number scores.

A term counts more the rarer it is among the documents, the oftener it
occurs in a document and the shorter that document is. Documents are
reduced to the items' terms once. Then tiles of documents (a row a document,
a column a term) are multiplied with tiles of items as dense matrices of
doubles. All products and sums stay below 2^53, so the doubles hold whole
numbers and equal scores are truly equal. Every task keeps the best
documents of each item only.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.llm.decontamination import WORD_BYTES
from paylens.llm.texts import read_table, slices, staged, texts_of

TOP = 20
#: UTF-8 bytes of item text that are searched for at once; their terms are sent to each task.
BLOCK_BYTES = 2_000_000
#: Most rows of a tile of items, columns of any tile, and rows of a tile of documents.
TILE_ITEMS, TILE_TERMS, TILE_DOCUMENTS = 256, 4096, 512
#: No term adds as much as this times its weight to a score.
LARGEST_IMPACT = 1_000_000
#: Weights of one matrix row add up to so much at most; an item of more has several rows.
LARGEST_ROW = (1 << 53) // LARGEST_IMPACT


def _terms_of(text: bytes) -> Counter:
    return Counter(text.translate(WORD_BYTES).split())


def _encode(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Each row's ``doc_id``, number of terms ``n``, and its known ``terms`` with their ``times``."""
    sent = docs.sparkSession.sparkContext.broadcast(numbers)
    names = ["doc_id", "n", "terms", "times"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in slices(batches):
            sizes, offsets, terms, times = [], [0], [], []
            for text in texts_of(batch.column("text")):
                counts = _terms_of(text)
                sizes.append(counts.total())
                for term in counts.keys() & known.keys():
                    terms.append(known[term])
                    times.append(counts[term])
                offsets.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(v, pa.int32())) for v in (terms, times)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], names)

    kinds = "long", "array<int>", "array<int>"
    schema = docs.select("doc_id", *[F.lit(None).cast(k).alias(n) for n, k in zip(names[1:], kinds)]).schema
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def _document_counts(encoded: DataFrame, size: int) -> np.ndarray:
    """In how many documents each of the ``size`` terms occurs; every partition sends its sums."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size, np.int64)
        for batch in batches:
            sums += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        seen = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(sums[seen])], ["term", "n"])

    parts = encoded.select("terms").mapInArrow(count, "term long, n long")
    found = parts.groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(size, np.int64)
    counts[found["term"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return counts


def _rows_of(weights: dict[int, int]) -> Iterator[dict[int, int]]:
    """An item's term weights, dealt to rows of at most ``LARGEST_ROW`` in total."""
    row, room = {}, LARGEST_ROW
    for term, weight in sorted(weights.items()):
        while weight:
            row[term] = min(weight, room)
            weight, room = weight - row[term], room - row[term]
            if not room:
                yield row
                row, room = {}, LARGEST_ROW
    if row:
        yield row


@dataclass
class ItemTile:
    """Some items as a sparse matrix over just their own terms."""

    items: np.ndarray
    first_rows: np.ndarray
    terms: np.ndarray
    entries: tuple[np.ndarray, np.ndarray, np.ndarray]
    rows: int

    @classmethod
    def of(cls, some: list[tuple[int, list[dict[int, int]]]]) -> ItemTile:
        rows = [row for _, part in some for row in part]
        terms, columns = np.unique([t for row in rows for t in row], return_inverse=True)
        places = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
        weights = np.array([w for row in rows for w in row.values()], float)
        first_rows = np.cumsum([0] + [len(part) for _, part in some])[:-1]
        return cls(np.array([item for item, _ in some]), first_rows, terms, (places, columns, weights), len(rows))

    def scores(self, documents: int, places: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> np.ndarray:
        """A row an item, a column a document; entries of the documents are given by place, term and impact."""
        total = np.zeros((self.rows, documents), np.int64)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[at] == terms
        at, places, impacts = at[known], places[known], impacts[known]
        mine, columns, weights = self.entries
        for start in range(0, len(self.terms), TILE_TERMS):
            width = min(TILE_TERMS, len(self.terms) - start)
            ours, theirs = np.zeros((self.rows, width)), np.zeros((documents, width))
            inside = (columns >= start) & (columns < start + width)
            ours[mine[inside], columns[inside] - start] = weights[inside]
            inside = (at >= start) & (at < start + width)
            theirs[places[inside], at[inside] - start] = impacts[inside]
            total += (ours @ theirs.T).astype(np.int64)
        return np.add.reduceat(total, self.first_rows, axis=0)


class Best:
    """The ``top`` best documents of each item so far; of equal scores, those with the least id."""

    def __init__(self, items: int, top: int) -> None:
        self.top, self.floor, self.rows = top, np.ones(items, np.int64), None

    def add(self, scores: np.ndarray, ids: pa.Array) -> None:
        floor = self.floor
        if scores.shape[1] > self.top:
            floor = np.maximum(floor, np.partition(scores, -self.top, axis=1)[:, -self.top])
        item, place = np.nonzero(scores >= floor[:, None])
        if not len(item):
            return
        columns = [pa.array(item), pa.array(scores[item, place]), ids.take(pa.array(place))]
        rows = pa.Table.from_arrays(columns, ["item", "score", "doc_id"])
        rows = rows if self.rows is None else pa.concat_tables([self.rows, rows])
        rows = rows.sort_by([("item", "ascending"), ("score", "descending"), ("doc_id", "ascending")])
        item = rows.column("item").to_numpy()
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        self.rows = rows.filter(pa.array(rank < self.top)).combine_chunks()
        last = rank == self.top - 1
        self.floor[item[last]] = rows.column("score").to_numpy()[last]


def _search(encoded: DataFrame, tiles: list[ItemTile], texts: int, length: int, top: int) -> DataFrame:
    """The best documents of each item in every partition: ``item``, ``doc_id``, ``score``."""
    sent = encoded.sparkSession.sparkContext.broadcast(tiles)
    names = ["item", "doc_id", "score"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = sent.value
        best = [Best(len(tile.items), top) for tile in tiles]
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_DOCUMENTS):
                part = batch.slice(start, TILE_DOCUMENTS)
                n = part.column("n").to_numpy()
                terms, times = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
                places = np.repeat(np.arange(len(n)), part.column("terms").value_lengths().to_numpy())
                measure = 75 + 25 * n * texts // length
                impacts = 1_000_000_000 * times // (1000 * times + 12 * measure[places])
                for tile, found in zip(tiles, best):
                    found.add(tile.scores(len(n), places, terms, impacts), part.column("doc_id"))
        for tile, found in zip(tiles, best):
            if found.rows is not None:
                items = pa.array(tile.items[found.rows.column("item").to_numpy()])
                table = pa.Table.from_arrays([items, found.rows.column("doc_id"), found.rows.column("score")], names)
                yield from table.to_batches()

    schema = encoded.select(F.lit(0).cast("long").alias("item"), "doc_id", F.lit(0).cast("long").alias("score")).schema
    return encoded.mapInArrow(search, schema)


def best_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``items`` has ``item_id`` and ``text``. Only scores above 0 count; equal
    ones rank by ``doc_id``, rows without an id last. Terms are runs of
    letters, digits and characters outside ASCII, with A-Z in lower case. Null
    and empty texts have none: such items get no rows. Repeated rows of an
    item count once; repeated documents are ranked each. Items are
    searched for in blocks of bounded size, however many there are.
    """
    items = staged(items.select("item_id", "text", F.xxhash64(F.struct("item_id", "text")).alias("item")).distinct(), "search-items")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, found = size // BLOCK_BYTES + 1, None
    for block in range(blocks):
        rows = items.filter(F.pmod("item", F.lit(blocks)) == block).select("item", F.coalesce("text", F.lit("")).alias("text"))
        wanted = [(row.item, _terms_of(row.text.encode())) for row in sorted(rows.collect())]
        numbers = {term: i for i, term in enumerate(sorted(set().union(*(terms for _, terms in wanted))))}
        encoded = staged(_encode(docs, numbers), "search-terms")
        texts, length = encoded.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        holding = _document_counts(encoded, len(numbers)).tolist()
        weight = [math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for n in holding]
        weighted = [(item, {numbers[t]: weight[numbers[t]] * k for t, k in terms.items()}) for item, terms in wanted]
        matrix = [(item, rows) for item, terms in weighted if (rows := list(_rows_of(terms)))]
        tiles = [ItemTile.of(matrix[i : i + TILE_ITEMS]) for i in range(0, len(matrix), TILE_ITEMS)]
        part = _search(encoded, tiles, texts, max(length, 1), top)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.join(items.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")


def best_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that each benchmark item's words lead to."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
