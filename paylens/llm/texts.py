"""Shared helpers: reading tables, staging results, words of texts, running totals."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.sources.reports import output_root

#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

_RANDOM = np.random.default_rng(20).integers(1, 1 << 64, (1 << 16) + 256, dtype=np.uint64)
#: A random number for every byte, and an odd one for every place in a word.
_BYTE_VALUES, _PLACE_VALUES = _RANDOM[:256], _RANDOM[256:] | np.uint64(1)
_IN_WORD = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

#: Rows that one window group holds on average; groups never depend on a data key alone.
ROWS_PER_GROUP = 50_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder in the shared output folder and read back.

    Later steps read the files: they don't compute ``df`` again, and a lost
    executor costs no more than its unfinished tasks.
    """
    path = f"{output_root(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterable[pa.RecordBatch], text_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """The batches cut so that a slice holds about ``text_bytes`` of Arrow data (one row at least)."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * text_bytes / max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def texts_of(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; null counts as an empty text."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """63-bit hashes of the words of all texts, and where each text's words begin (and the last end).

    Words are runs of other bytes than ASCII white space.
    """
    found, counts, start = [np.zeros(0, np.int64)], [0], 0
    while start < len(texts):
        stop, size = start, 0
        while stop < len(texts) and (stop == start or size + len(texts[stop]) < 1_000_000):
            size, stop = size + len(texts[stop]), stop + 1
        data = np.frombuffer(b" ".join([*texts[start:stop], b""]), np.uint8)
        inside = _IN_WORD[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        if len(inside) and inside[0]:
            edges = np.insert(edges, 0, 0)
        first, lengths = edges[::2], edges[1::2] - edges[::2]
        begins = np.cumsum(lengths) - lengths
        places = np.arange(lengths.sum()) - np.repeat(begins, lengths)
        values = _BYTE_VALUES[data[inside]] * _PLACE_VALUES[places & 0xFFFF]
        sums = np.add.reduceat(values, begins) if len(begins) else np.zeros(0, np.uint64)
        sums = (sums ^ (sums >> np.uint64(32))) * _PLACE_VALUES[0]
        found.append(((sums ^ (sums >> np.uint64(29))) >> np.uint64(1)).astype(np.int64))
        ends = np.cumsum([len(text) + 1 for text in texts[start:stop]])
        counts.extend(np.diff(np.searchsorted(first, ends), prepend=0).tolist())
        start = stop
    return np.concatenate(found), np.cumsum(counts)


def with_text_column(df: DataFrame, name: str, kind: str, of_text: Callable[[bytes], object]) -> DataFrame:
    """``df`` with ``text`` replaced by ``name``, computed from the bytes of each text."""
    rest = [c for c in df.columns if c != "text"]
    out = df.select(*rest, F.lit(None).cast(kind).alias(name)).schema

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in slices(batches):
            values = [of_text(text) for text in texts_of(batch.column("text"))]
            kept = kept or pa.array([None], kind_of[kind]).type
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in rest] + [pa.array(values, kept)], [*rest, name])

    kind_of = {"long": pa.int64(), "double": pa.float64(), "array<double>": pa.list_(pa.float64()), "array<long>": pa.list_(pa.int64())}
    return df.select(*rest, "text").mapInArrow(compute, out)


def count_words(df: DataFrame, name: str = "size") -> DataFrame:
    """``df`` with ``text`` replaced by its number of words between ASCII white space (null: 0)."""
    return with_text_column(df, name, "long", lambda text: len(text.split()))


def group_bits(rows: int) -> int:
    """Bits of a hash that cut ``rows`` into groups of about ``ROWS_PER_GROUP``."""
    return max(0, (rows // ROWS_PER_GROUP).bit_length())


def running_total(df: DataFrame, groups: list[str], key: str, value: Column, bits: int, name: str) -> DataFrame:
    """``df`` with the running total of ``value`` in each group, the row itself included.

    Rows run in the order of ``key``, a hash spread over all 64 bits. Its
    first ``bits`` bits cut each group into parts that are totalled alone;
    each part then starts from the total of those before it. So no task
    holds a whole group, however large.
    """
    part = F.shiftrightunsigned(F.col(key), 64 - bits).cast("int") if bits else F.lit(0)
    cut = df.withColumn("_part", part).withColumn("_value", value)
    # A null group is a group like any other: its place in the join is taken by a hash and a flag.
    spot = F.xxhash64(*[F.struct(F.col(g).isNull(), F.col(g)) for g in groups], F.lit(0)) if groups else F.lit(0)
    cut = cut.withColumn("_spot", spot)
    sums = cut.groupBy("_spot", "_part").agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy("_spot").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("_spot", "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_spot", "_part").orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    total = F.col("_before") + F.sum("_value").over(inside)
    return cut.join(before, ["_spot", "_part"]).withColumn(name, total).drop("_part", "_value", "_spot", "_before")
