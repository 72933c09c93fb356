"""Spelling variants: words one letter apart, and the common form that a rare one stands for.

Every word gets a terminator and is turned through all its rotations. A
rotation that ends with the edited letter begins with all the others, in
order. So the words that another letter in that place makes, and the word
without it, stand together among the sorted rotations, as one group that
begins with the same letters. A group has a member a letter at most.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.texts import slices, staged, texts_of

#: Latin-1 letters with A-Z in lower case; every other character separates words.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
#: Stands after the last letter of a word in its rotations. No word has it.
END = "\0"
#: A word stands for another if it occurs so many times as often.
RATIO = 10
#: Different words that a task counts before it sends their counts on.
COUNTED_AT_ONCE = 500_000


def letter_runs(text: bytes) -> list[bytes]:
    """The runs of letters A-Z, a-z and U+00C0 to U+00FF of a UTF-8 text, as Latin-1 with A-Z in lower case."""
    return text.decode("utf-8", "replace").encode("latin-1", "replace").translate(LETTERS).split()


def count_runs(docs: DataFrame, shortest: int = 7, rarest: int = 2) -> DataFrame:
    """Each ``word`` of at least ``shortest`` letters and how often it occurs (``n``, ``rarest`` or more)."""

    def sent(counts: Counter) -> pa.RecordBatch:
        words = [word.decode("latin-1") for word in counts]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in slices(batches):
            for text in texts_of(batch.column(0)):
                counts.update(word for word in letter_runs(text) if len(word) >= shortest)
            if len(counts) >= COUNTED_AT_ONCE:
                yield sent(counts)
                counts = Counter()
        yield sent(counts)

    parts = docs.select("text").mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= rarest)


def _rotations(words: DataFrame) -> DataFrame:
    """Every rotation of every word, under all its letters (``edited`` is empty) and under all but the last.

    ``again``: the letter before the edited one is the same, so the word
    without either is one word, which is found more than once.
    """
    size = F.length("word")
    turned = F.transform(
        F.sequence(F.lit(0), size),
        lambda i: F.concat(F.substr("word", i + 1), F.lit(END), F.substr("word", F.lit(1), i)),
    )
    rotations = words.select("n", size.alias("size"), F.explode(turned).alias("turned"))
    last = F.right("turned", F.lit(1))
    keys = F.array(
        F.struct(F.col("turned").alias("rest"), F.lit("").alias("edited")),
        F.struct(F.substr("turned", F.lit(1), F.col("size")).alias("rest"), last.alias("edited")),
    )
    rows = rotations.select("n", F.explode(keys).alias("key")).select("n", "key.rest", "key.edited")
    return rows.filter(F.col("edited") != END)


def near_words(words: DataFrame) -> DataFrame:
    """For each ``word`` with any one letter away: how many (``n_near``), and the most frequent (``near``, ``near_n``).

    One letter is inserted, deleted or replaced. Of equally frequent words
    the first in code-point order counts. ``words`` has distinct words and
    their frequencies ``n``.
    """
    rows = _rotations(words)
    whole, again = F.col("edited") == "", F.col("edited") == F.right("rest", F.lit(1))
    # The word that a group's row stands for: what follows the terminator, the edited letter, what precedes it.
    word = F.concat(F.substring_index("rest", END, -1), "edited", F.substring_index("rest", END, 1))
    group = Window.partitionBy("rest")
    best_first = group.orderBy(F.desc("n"), "word")
    seen = rows.withColumn("word", word).select(
        "word",
        F.row_number().over(best_first).alias("place"),
        F.first(F.struct("n", "word")).over(best_first).alias("best"),
        F.lead(F.struct("n", "word")).over(best_first).alias("next"),
        F.count("*").over(group).alias("members"),
        (whole & F.max(again).over(group) | again & F.max(whole).over(group)).alias("met_before"),
    )
    near = F.when(F.col("place") == 1, F.col("next")).otherwise(F.col("best"))
    met = seen.filter("members > 1").select("word", near.alias("near"), (F.col("members") - 1 - F.col("met_before").cast("int")).alias("n_near"))
    best = F.min(F.struct((-F.col("near.n")).alias("n"), F.col("near.word").alias("word"))).alias("near")
    return met.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("near.word").alias("near"), (-F.col("near.n")).alias("near_n")
    )


def spelling_forms(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Each ``word`` with its ``form``, the form's form and so on to the last (``root``), and their counts.

    The form is the most frequent word one letter away, if it occurs at
    least ``ratio`` times as often; else there is none, and the root is the
    word itself. Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` (words one
    letter away) and ``form_n``. Null words are left out.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more: forms must become more frequent")
    words = staged(words.filter("word IS NOT NULL").select("word", "n"), "spelling-words")
    common = F.col("near_n") >= ratio * F.col("n")
    rows = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("near")).alias("form"), F.when(common, F.col("near_n")).alias("form_n")
    )
    rows = staged(rows, "spelling-forms")
    roots = rows.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Each step to a form multiplies the frequency, each join doubles the steps.
    steps = math.log(max(rows.agg(F.max("n")).first()[0] or 1, 1), ratio) + 1
    for _ in range(math.ceil(math.log2(steps))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = staged(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
