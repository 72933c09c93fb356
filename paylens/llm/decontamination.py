"""Removal of documents that hold passages of a benchmark.

The documents of a task form a shard. Its suffixes are sorted into a suffix
array, in which a binary search finds every place where a benchmark suffix
begins for at least a window's length; the match is then read on to its end.
The benchmark is cut into blocks of bounded size, so it may be of any length.
"""

from __future__ import annotations

import struct
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.texts import read_table, slices, texts_of

#: A-Z become a-z, letters, digits and bytes of other scripts stay, the rest separates words.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
#: UTF-8 bytes of benchmark text that are searched for at once; as much is sent to each task.
BLOCK_BYTES = 8_000_000
#: Suffixes are sorted by so many words, or a window if it is longer; longer matches are read on in the texts.
SORTED_WORDS = 32

MATCH = "item_id string, item_start int, doc_start int, n_words int"
_MATCHES = pa.list_(
    pa.struct([("item_id", pa.string()), ("item_start", pa.int32()), ("doc_start", pa.int32()), ("n_words", pa.int32())])
)


def _packed(numbers: list[int]) -> bytes:
    return struct.pack(f">{len(numbers)}I", *numbers)


class BenchmarkBlock:
    """Some benchmark items, ready to be searched for: word numbers and the suffixes of each window."""

    def __init__(self, items: list[tuple[str, bytes]], window: int) -> None:
        self.numbers: dict[bytes, int] = {}
        self.items: list[tuple[str, list[int]]] = []
        self.suffixes: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for item_id, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in text.translate(WORD_BYTES).split()]
            self.items.append((item_id, words))
            size = min(window, len(words))
            for start in range(len(words) - size + 1 if size else 0):
                self.suffixes[_packed(words[start : start + size])].append((len(self.items) - 1, start))
        self.sorted_words = max(SORTED_WORDS, window)
        self.shortest = min((len(key) // 4 for key in self.suffixes), default=0)
        self.first_words = np.zeros(len(self.numbers) + 1, bool)
        self.first_words[[struct.unpack_from(">I", key)[0] for key in self.suffixes]] = True

    def search(self, texts: list[bytes]) -> tuple[list[int], list[list[tuple]]]:
        """Words of each text, and its longest verbatim matches as (item, start there, start here, words)."""
        number = self.numbers.get
        counts, parts = [], []
        for text in texts:
            words = text.translate(WORD_BYTES).split()
            counts.append(len(words))
            # A zero, the number of all words that no item has, ends each text.
            parts.append(np.fromiter((number(w, 0) for w in words), np.uint32, len(words)))
            parts.append(np.zeros(1, np.uint32))
        found: list[list[tuple]] = [[] for _ in texts]
        if not self.suffixes or not texts:
            return counts, found
        shard = np.concatenate(parts)
        starts = np.cumsum([0] + [n + 1 for n in counts])
        for at, item, begin, length in self._matches(shard):
            doc = int(np.searchsorted(starts, at, "right")) - 1
            found[doc].append((self.items[item][0], begin, at - int(starts[doc]), length))
        return counts, found

    def _suffix_array(self, shard: np.ndarray) -> tuple[list[bytes], list[int]]:
        """The sorted suffixes that can begin a window: enough known words, the first of them a window's first."""
        known = shard != 0
        stops = np.append(np.flatnonzero(~known), len(shard))
        may = np.flatnonzero(known & self.first_words[shard])
        may = may[stops[np.searchsorted(stops, may)] - may >= self.shortest]
        data, width = shard.astype(">u4").tobytes(), 4 * self.sorted_words
        suffixes = sorted((data[4 * i : 4 * i + width], i) for i in may.tolist())
        return [key for key, _ in suffixes], [i for _, i in suffixes]

    def _matches(self, shard: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        keys, places = self._suffix_array(shard)
        if not keys:
            return
        for window, sources in self.suffixes.items():
            low = bisect_left(keys, window)
            if low == len(keys) or not keys[low].startswith(window):
                continue
            for at in places[low : bisect_left(keys, window + b"\xff" * 4, low)]:
                for item, begin in sources:
                    words = self.items[item][1]
                    if begin and at and shard[at - 1] == words[begin - 1]:
                        continue  # part of the match that begins a word earlier
                    end = len(window) // 4
                    while begin + end < len(words) and shard[at + end] == words[begin + end]:
                        end += 1
                    yield at, item, begin, end


def _blocks(benchmark: DataFrame, window: int) -> Iterator[BenchmarkBlock]:
    """The benchmark's distinct items in blocks of about ``BLOCK_BYTES``."""
    items = benchmark.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    items = items.filter("item_id IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // BLOCK_BYTES + 1
    for block in range(count):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).collect()
        yield BenchmarkBlock([(r.item_id, r.text.encode()) for r in sorted(rows)], window)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Each row of ``docs`` as ``doc``, its ``n_words`` and its verbatim ``matches`` with the benchmark.

    A match has ``window`` words at least, or is a whole item of fewer, and
    can't be made longer on either side. Null texts have no words; items
    without words or without an id match nothing; repeated items count once.
    """
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.lit(0).cast("long").alias("n_words"))
    rows = rows.withColumn("matches", F.expr(f"CAST(array() AS array<struct<{MATCH.replace(' ', ':').replace(',:', ',')}>>)"))
    spark = docs.sparkSession
    for block in _blocks(benchmark, window):
        sent = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                counts, found = sent.value.search(texts_of(batch.column("doc").field("text")))
                earlier = batch.column("matches").to_pylist()
                matches = [
                    old + [dict(zip(("item_id", "item_start", "doc_start", "n_words"), m)) for m in new]
                    for old, new in zip(earlier, found)
                ]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc"), pa.array(counts, pa.int64()), pa.array(matches, _MATCHES)],
                    ["doc", "n_words", "matches"],
                )

        rows = rows.mapInArrow(search, rows.schema)
    return rows


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the rows that share a passage with the benchmark."""
    clean = benchmark_matches(docs, benchmark, window).filter(F.size("matches") == 0)
    return clean.select(*[F.col("doc")[c].alias(c) for c in docs.columns])


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, the items found, and the longest match."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = benchmark_matches(docs, read_table(spark, folder, "benchmark"))
    covered = F.flatten(F.transform("matches", lambda m: F.sequence(m.doc_start, m.doc_start + m.n_words - 1)))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m.item_id)))
    longest = F.coalesce(F.array_max(F.transform("matches", lambda m: m.n_words)), F.lit(0))
    return found.select(
        F.col("doc.doc_id").alias("doc_id"),
        "n_words",
        F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
        longest.alias("longest_match"),
    )
