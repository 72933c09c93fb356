"""Removal of passages that an earlier document already has.

Windows of words that occur in two documents are found level by level. At
each level, only windows that hold a window repeated at the level before are
looked at, and they are about twice as long; this ends at the wanted length
or when nothing is repeated any more. On the short levels a few windows are
enough: of all short windows in a longer one, that with the least hash. Equal
long windows agree in it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.texts import read_table, slices, staged, texts_of, word_hashes

WINDOW = 13
#: No level has shorter windows.
SHORTEST = 6
#: Windows are matched in this many buckets, and one more for every so many bytes of text.
BUCKETS = 64
BUCKET_BYTES = 20_000_000
#: Window hashes that a task compares with each other at once; doing so takes about ten times the room.
DEALT_BYTES = 15_000_000
#: Compressed texts that are read at once.
PACKED_BYTES = 3_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def levels_to(window: int) -> list[int]:
    """Window lengths of the levels, each at most twice the one before: 7 and 13 for 13."""
    levels = [window]
    while levels[0] >= 2 * SHORTEST:
        levels.insert(0, (levels[0] + 1) // 2)
    return levels


def _windows(words: np.ndarray, length: int) -> np.ndarray:
    """A 63-bit hash of every window of ``length`` words, from the words' hashes."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.int64)
    words, total = words.astype(np.uint64), np.zeros(count, np.uint64)
    for i in range(length):
        total = (total ^ (total >> np.uint64(31))) * _STEP + words[i : i + count]
    total ^= total >> np.uint64(32)
    return ((total * _STEP) >> np.uint64(1)).astype(np.int64)


def _least(hashes: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    least = hashes[: max(0, len(hashes) - width + 1)].copy()
    for i in range(1, width):
        np.minimum(least, hashes[i : i + len(least)], out=least)
    return least


def _candidates(words: np.ndarray, level: int, levels: list[int], repeated: np.ndarray | None) -> np.ndarray:
    """Starts of the windows to look at: those whose least shorter window is ``repeated`` (None: all)."""
    length = levels[level]
    if repeated is None:
        return np.arange(max(0, len(words) - length + 1))
    shorter = levels[level - 1]
    return np.flatnonzero(np.isin(_least(_windows(words, shorter), length - shorter + 1), repeated))


def _by_document(ids: pa.Array, ranks: np.ndarray, values: np.ndarray) -> list[pa.Array]:
    """The documents that ``ranks`` names (places in ``ids``) and the list of each one's ``values``."""
    order = np.argsort(ranks, kind="stable")
    named, starts = np.unique(ranks[order], return_index=True)
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    return [ids.take(pa.array(named)), pa.ListArray.from_arrays(offsets, pa.array(values[order].astype(np.int64)))]


def _shared(windows: DataFrame, buckets: int, later_only: bool) -> DataFrame:
    """Per document with any (``doc_id``), which of its windows another document has too (``found``).

    ``windows`` has ``doc_id``, ``hashes`` and maybe ``starts``, two arrays that
    go together; ``found`` lists the starts, or else the hashes. With
    ``later_only``, a window counts only in documents after its first one.

    Hashes travel in packed buckets. What a batch can settle by itself isn't
    sent to the hash's bucket: only the batch's first document with a window
    is. So a passage that a third of all documents share makes no bucket large.
    """
    lists = windows.columns[1:]
    schema = windows.select(F.lit(0).alias("bucket"), F.lit(True).alias("settled"), F.array("doc_id").alias("ids"), *lists).schema

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, DEALT_BYTES):
            batch = batch.sort_by("doc_id")
            ids = batch.column("doc_id").dictionary_encode()
            lengths = batch.column("hashes").value_lengths().to_numpy()
            doc = np.repeat(ids.indices.to_numpy(), lengths)
            columns = [batch.column(c).flatten() for c in lists]
            hashes = columns[0].to_numpy()
            _, firsts, which = np.unique(hashes, return_index=True, return_inverse=True)
            later = doc > doc[firsts][which]
            settled = later if later_only else (np.bincount(which, later, len(firsts)) > 0)[which]
            sent, known = np.flatnonzero(~later), np.flatnonzero(settled)
            entries = np.concatenate([sent, known])
            bucket = np.concatenate([hashes[sent] % buckets, buckets + doc[known] % buckets])
            order = np.argsort(bucket, kind="stable")
            entries, bucket = pa.array(entries[order]), bucket[order]
            used, starts = np.unique(bucket, return_index=True)
            offsets = pa.array(np.append(starts, len(bucket)), pa.int32())
            packed = [ids.dictionary.take(pa.array(doc).take(entries)), *(c.take(entries) for c in columns)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(used % buckets, pa.int32()),
                    pa.array(used >= buckets),
                    *(pa.ListArray.from_arrays(offsets, values) for values in packed),
                ],
                schema.names,
            )

    def settle(bucket: pa.Table) -> pa.Table:
        bucket = bucket.combine_chunks()
        parts = []
        for settled in (True, False):
            rows = bucket.filter(pa.compute.equal(bucket["settled"], settled))
            columns = [pa.compute.list_flatten(rows[c]).combine_chunks() for c in ("ids", *lists)]
            ids = columns[0].unique()
            ids = ids.take(pa.compute.sort_indices(ids))
            ranks, values = pa.compute.index_in(columns[0], ids).to_numpy(), columns[-1].to_numpy()
            if not settled and len(ranks):
                _, which = np.unique(columns[1].to_numpy(), return_inverse=True)
                first = np.full(which.max() + 1, len(ids))
                np.minimum.at(first, which, ranks)
                later = ranks > first[which]
                chosen = later if later_only else (np.bincount(which, later, len(first)) > 0)[which]
                ranks, values = ranks[chosen], values[chosen]
            parts.append(pa.Table.from_arrays(_by_document(ids, ranks, values), ["doc_id", "found"]))
        return pa.concat_tables(parts)

    out = windows.select("doc_id", F.lit(None).cast("array<long>").alias("found")).schema
    found = windows.filter("doc_id IS NOT NULL AND size(hashes) > 0").mapInArrow(deal, schema)
    found = found.groupBy("bucket").applyInArrow(settle, out)
    return found.groupBy("doc_id").agg(F.flatten(F.collect_list("found")).alias("found"))


def _short_windows(docs: DataFrame, level: int, levels: list[int]) -> DataFrame:
    """Per document, the hashes of its sampled windows of this level."""
    marked = "found" in docs.columns
    schema = docs.select("doc_id", F.lit(None).cast("array<long>").alias("hashes")).schema

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, PACKED_BYTES):
            chosen = []
            before = batch.column("found") if marked else None
            hashed, starts = word_hashes(_unpacked(batch.column("text")))
            for i in range(batch.num_rows):
                words = hashed[starts[i] : starts[i + 1]]
                own = _windows(words, levels[level])
                least = np.unique(_least(own, levels[level + 1] - levels[level] + 1))
                if marked:
                    near = _candidates(words, level, levels, np.array(before[i].as_py() or [], np.int64))
                    least = np.intersect1d(least, own[near])
                chosen.append(least)
            hashes = pa.array(chosen, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), hashes], ["doc_id", "hashes"])

    return docs.mapInArrow(sample, schema)


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the compressed ``text`` (null where it is empty), for texts that have to travel."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [zstandard.compress(text, 1) if text else None for text in texts_of(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.binary())], ["doc_id", "text"])

    return docs.select("doc_id", "text").mapInArrow(pack, docs.select("doc_id", F.lit(None).cast("binary").alias("text")).schema)


def _unpacked(column: pa.Array) -> list[bytes]:
    """The bytes of plain or compressed texts; null counts as an empty text."""
    if not pa.types.is_binary(column.type):
        return texts_of(column)
    return [zstandard.decompress(text) if text else b"" for text in column.to_pylist()]


def _copies(docs: DataFrame) -> DataFrame:
    """Documents whose text an earlier one has word for word: ``doc_id`` and a true ``copied``."""
    texts = docs.filter("text IS NOT NULL").select("doc_id", F.unhex(F.md5("text")).alias("digest"))
    first = texts.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    later = texts.join(first.filter("first < last"), "digest").filter("doc_id > first")
    return later.select("doc_id", F.lit(True).alias("copied")).distinct()


def _numbered(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and a number of its own for each ``row``, in the order of ids and then texts (no id: none)."""
    # Equal rows are told apart by chance, so that one range needn't hold them all.
    ordered = docs.select("doc_id", "text").orderBy("doc_id", F.md5("text"), F.rand(5))
    number = F.when(F.col("doc_id").isNotNull(), F.monotonically_increasing_id())
    return staged(ordered.withColumn("row", number), "numbered-texts")


def repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document, the words that stand in a ``window`` that a document with a smaller ``doc_id`` has.

    Returns ``doc_id``, ``n_words``, ``removed`` (array of word ranges
    ``start``, ``end``, without the end), ``n_removed`` and ``kept_sha256``, the
    checksum of the other words joined by spaces. Windows are judged on the
    texts as given. Null texts have no words. Rows without an id are neither
    searched nor found. Rows that share an id are documents of their own, one
    after the other: the second of two equal rows loses what the first keeps.
    """
    ids = docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count()
    if ids.filter("count > 1").isEmpty():
        return _passages_by_id(docs, window)
    rows = _numbered(docs)
    found = _passages_by_id(rows.select(F.col("row").alias("doc_id"), "text"), window)
    names = rows.filter("row IS NOT NULL").select("row", F.col("doc_id").alias("id"))
    return found.join(names, F.col("doc_id") == F.col("row"), "left").select(F.col("id").alias("doc_id"), *found.columns[1:])


def _passages_by_id(docs: DataFrame, window: int) -> DataFrame:
    """``repeated_passages`` of documents with different ids."""
    levels = levels_to(window)
    copies = _copies(docs)
    texts, packed = docs.select("doc_id", "text"), _packed(docs)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = BUCKETS + size // BUCKET_BYTES
    for level in range(len(levels) - 1):
        marks = _shared(_short_windows(texts, level, levels), buckets, later_only=False)
        texts = packed.join(marks, "doc_id", "left")
    marked = len(levels) > 1
    # A copy of a whole text needs no search: its first occurrence has every window.
    texts = (texts if marked else packed).join(copies, "doc_id", "left")

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, PACKED_BYTES):
            before = batch.column("found") if marked else None
            columns: list[list] = [[], [], [], [], []]
            texts = _unpacked(batch.column("text"))
            hashed, begins = word_hashes(texts)
            for i, text in enumerate(texts):
                words = text.split()
                starts = np.zeros(0, np.int64)
                copied = batch.column("copied")[i].is_valid and len(words) >= window
                if not copied and (not marked or before[i].is_valid):
                    known = np.array(before[i].as_py(), np.int64) if marked else None
                    starts = _candidates(hashed[begins[i] : begins[i + 1]], len(levels) - 1, levels, known)
                whole = hashlib.sha256(b"" if copied else b" ".join(words)).hexdigest()
                searched = batch.column("text")[i].as_py() if len(starts) else None
                values = len(words), copied, whole, searched, starts
                for column, value in zip(columns, values):
                    column.append(value)
            kinds = pa.int64(), pa.bool_(), pa.string(), pa.binary(), pa.list_(pa.int32())
            arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], names)

    names = ["doc_id", "n_words", "copied", "whole", "text", "starts"]
    kinds = "long", "boolean", "string", "binary", "array<int>"
    schema = docs.select("doc_id", *[F.lit(None).cast(k).alias(n) for n, k in zip(names[1:], kinds)]).schema
    looked = staged(texts.mapInArrow(look, schema), "repeat-candidates")

    def hash_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Hashes don't compress: making them anew is cheaper than keeping them in the written table.
        for batch in slices(batches, PACKED_BYTES):
            hashed, begins = word_hashes(_unpacked(batch.column("text")))
            hashes = [
                _windows(hashed[begins[i] : begins[i + 1]], window)[starts.values.to_numpy()]
                for i, starts in enumerate(batch.column("starts"))
            ]
            columns = [batch.column("doc_id"), pa.array(hashes, pa.list_(pa.int64())), batch.column("starts")]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "hashes", "starts"])

    searched = looked.filter("text IS NOT NULL").select("doc_id", "text", "starts")
    schema = looked.select("doc_id", F.lit(None).cast("array<long>").alias("hashes"), "starts").schema
    later = _shared(searched.mapInArrow(hash_again, schema), buckets, later_only=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, PACKED_BYTES):
            removed, digests = [], []
            for text, found in zip(_unpacked(batch.column("text")), batch.column("found")):
                words, starts = text.split(), np.unique(found.values.to_numpy())
                breaks = np.flatnonzero(np.diff(starts) > window) + 1
                ranges = [(int(run[0]), int(run[-1]) + window) for run in np.split(starts, breaks)]
                ends = [0, *(place for pair in ranges for place in pair), len(words)]
                kept = [w for a, b in zip(ends[::2], ends[1::2]) for w in words[a:b]]
                removed.append([{"start": a, "end": b} for a, b in ranges])
                digests.append(hashlib.sha256(b" ".join(kept)).hexdigest())
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            columns = [batch.column("doc_id"), pa.array(removed, kind), pa.array(digests)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "removed", "kept_sha256"])

    ranges = F.lit(None).cast("array<struct<start:int,end:int>>").alias("removed")
    schema = docs.select("doc_id", ranges, F.lit("").alias("kept_sha256")).schema
    changed = looked.filter("text IS NOT NULL").select("doc_id", "text").join(later, "doc_id").mapInArrow(cut, schema)
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r.end - r.start)
    everything = F.array(F.struct(F.lit(0).alias("start"), F.col("n_words").cast("int").alias("end")))
    rows = looked.select("doc_id", "n_words", "copied", "whole").join(changed, "doc_id", "left")
    return rows.withColumn("removed", F.when(F.col("copied"), everything).otherwise(F.col("removed"))).select(
        "doc_id",
        "n_words",
        F.coalesce("removed", F.expr("CAST(array() AS array<struct<start:int,end:int>>)")).alias("removed"),
        F.coalesce(length, F.lit(0)).alias("n_removed"),
        F.coalesce("kept_sha256", "whole").alias("kept_sha256"),
    )


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those in passages of earlier documents, and a checksum of what is left."""
    found = repeated_passages(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")
