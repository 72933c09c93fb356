"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint is cut into two halves. If two fingerprints differ in at most
two bits, one of the halves differs in at most one, so the two share that
half with one bit blanked. Each fingerprint is indexed under its 64 blanked
halves; those that meet under one key are compared in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.components import connected_components
from paylens.llm.texts import LOWER, read_table, staged, with_text_column

HASH_SEED = 42
#: Keys with more fingerprints than this are solved by common neighbours instead of pairs.
CROWDED_KEY = 32


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 without words.

    A bit is set if it is set in over half of the hashes of the text's
    word shingles, repeats included. A text of fewer words is one shingle.
    """
    words = text.translate(LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    count = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, HASH_SEED) for s in shingles), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 4096):
        part = hashes[start : start + 4096].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``print`` (long) of every row."""
    return with_text_column(docs.select("doc_id", "text"), "print", "long", lambda t: fingerprint(t, shingle_words))


def _blanked_halves(prints: np.ndarray) -> np.ndarray:
    """64 keys a fingerprint: each half without one of its bits, behind the half's and the bit's number."""
    bits = np.arange(32, dtype=np.uint64)
    halves = np.stack([prints & np.uint64(0xFFFFFFFF), prints >> np.uint64(32)], axis=1)
    blanked = halves[:, :, None] & ~(np.uint64(1) << bits)
    tags = np.arange(64, dtype=np.uint64).reshape(2, 32) << np.uint64(32)
    return (blanked | tags).reshape(len(prints), 64)


def _one_bit_neighbours(prints: np.ndarray) -> np.ndarray:
    """65 keys a fingerprint: itself and every fingerprint one bit away."""
    flips = np.concatenate([[np.uint64(0)], np.uint64(1) << np.arange(64, dtype=np.uint64)])
    return prints[:, None] ^ flips


def _keyed(prints: DataFrame, keys_of: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for start in range(0, len(own), 2000):
                part = own[start : start + 2000]
                keys = keys_of(part.view(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.reshape(-1).view(np.int64)), pa.array(np.repeat(part, keys.shape[1]))],
                    ["key", "print"],
                )

    return prints.select("print").mapInArrow(explode, "key long, print long")


def link_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (``low``, ``high``) that join all distinct fingerprints at most ``max_bits`` (0 to 2) apart.

    Pairs that meet under a key are compared in full. Where over
    ``CROWDED_KEY`` fingerprints share a key, pairs would grow with its
    square. There, two fingerprints within two bits are found by a common
    neighbour one bit from both, and each is linked to the least one around
    that neighbour only (within one bit: to the neighbours that exist).

    Each fingerprint has 64 keys, which Spark's size estimates don't know
    of. All joins are therefore told to sort and merge, or else a table that
    looks small would be gathered in the driver to be broadcast.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    keys = _keyed(prints.select("print").distinct(), _blanked_halves)
    sizes = keys.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    shared = staged(keys.join(sizes.hint("merge"), "key"), "shared-halves")
    few = shared.filter(F.col("n") <= CROWDED_KEY)
    highs = few.select("key", F.col("print").alias("high"))
    pairs = few.select("key", F.col("print").alias("low")).join(highs.hint("merge"), "key")
    crowded = shared.filter(F.col("n") > CROWDED_KEY).select("print").distinct()
    around = _keyed(crowded, _one_bit_neighbours).withColumnRenamed("print", "high")
    if max_bits == 2:
        centres = around.groupBy("key").agg(F.min("high").alias("low"))
    else:
        centres = crowded.select(F.col("print").alias("key"), F.col("print").alias("low"))
    near = pairs.union(around.join(centres.hint("merge"), "key").select("key", "low", "high")).filter("low < high")
    return near.filter(F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= max_bits).select("low", "high").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Every row's ``doc_id``, ``print`` and ``component_id``.

    Documents are linked if their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the least ``doc_id`` that can be
    reached over links. Null and empty texts have fingerprint 0 and are
    linked like any other. Repeated rows come back repeated.
    """
    prints = staged(fingerprints(docs, shingle_words), "fingerprints")
    roots = connected_components(link_fingerprints(prints, max_bits))
    firsts = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    rooted = firsts.join(roots.hint("merge"), firsts.print == roots.node, "left").select(
        "print", "first", F.coalesce("root", "print").alias("root")
    )
    ids = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    found = rooted.join(ids.hint("merge"), "root").select("print", "component_id")
    return prints.join(found.hint("merge"), "print").select("doc_id", "print", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the least ``doc_id``.

    Rows are told apart by id and text: where an id is repeated, only rows
    whose texts are near copies of each other leave one. Rows without a
    ``doc_id`` can't be told apart and all stay.
    """
    named = docs.filter(F.col("doc_id").isNotNull())
    own = "_" * (1 + max(map(len, docs.columns)))  # no other column's name
    named = named.withColumn(own, F.xxhash64("text"))
    both = F.struct(F.col("doc_id").alias("id"), F.col(own).alias("text")).alias("doc_id")
    groups = near_duplicate_groups(named.select(both, "text"), shingle_words, max_bits)
    gone = groups.filter("doc_id > component_id").select(F.col("doc_id.id").alias("doc_id"), F.col("doc_id.text").alias(own))
    kept = named.join(gone.distinct().hint("merge"), ["doc_id", own], "left_anti").dropDuplicates(["doc_id", own])
    return kept.select(*docs.columns).union(docs.filter(F.col("doc_id").isNull()))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint (16 hex digits) and near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
