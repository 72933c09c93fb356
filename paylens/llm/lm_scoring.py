"""Likelihood of texts under a hidden Markov language model.

A chain of latent states runs through a text; each state emits words with
probabilities of its own. Baum-Welch training adds up expected counts in
every partition and sums them over the cluster. The likelihood of a text is
computed exactly over its whole length by the scaled forward recursion.

Frequent words are symbols of the chain. While it is trained, all other
words share one symbol. Then each of them gets emissions of its own: its
expected count in each state, summed over the cluster into a table by word.
Blocks of texts ask it for their words, packed in buckets. Add-one smoothing in each state leaves a share
for unseen words, so the probabilities of all texts sum to at most one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.texts import LOWER, read_table, slices, staged, texts_of, word_hashes

STATES = 8
ROUNDS = 8
#: Words whose emissions every task holds, by frequency (below 65,536); those of all others are looked up.
SYMBOLS = 16_384
#: Training reads texts in pieces of so many words, scoring reads them whole.
PIECE = 128
#: Weight, in words, of the overall frequencies in each state's emissions.
PRIOR = 2_000.0
#: Texts are kept in blocks of about so many bytes, which ask for each of their words once.
BLOCK_BYTES = 24_000_000
#: Training tasks send counts of the model's size each, so they are few, but read at most about so many tokens.
TASK_TOKENS = 100_000_000
#: Words are summed and looked up in one bucket for every so many tokens.
BUCKET_TOKENS = 4_000_000
#: A task sends the state counts of its words at its end, or once it holds so many words.
HELD_WORDS = 1_000_000
#: Stands for the end of a text among the 64-bit hashes of words.
END = 0


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased words of all texts as hashes, each text followed by its end, and where each begins."""
    words, starts = word_hashes([text.translate(LOWER) for text in texts])
    return np.insert(words, starts[1:], END), starts + np.arange(len(starts))


def count_tokens_of(docs: DataFrame) -> DataFrame:
    """``word`` (hash) and ``n``: how often each token occurs in the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 30_000_000):
            words, n = np.unique(_tokens(texts_of(batch.column(0)))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n.astype(np.int64))], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The common words' hashes (sorted), their counts and symbols, and the totals over all words."""

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    frequencies: np.ndarray
    total: int
    distinct: int
    other_mass: int

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        top = counts.orderBy(F.desc("n"), "word").limit(SYMBOLS).toPandas()
        words, n = top["word"].to_numpy(np.int64), top["n"].to_numpy(np.int64)
        size = min(SYMBOLS, len(words))
        symbols = np.minimum(np.arange(len(words)), size)
        named = n[:size].astype(float)
        frequencies = np.append(named, total - named.sum() + 1)
        order = np.argsort(words)
        # Of the words without a symbol of their own: their tokens and kinds, and one for unseen words.
        other = int(total - n[:size].sum()) + distinct - size + 1
        return cls(words[order], n[order], symbols[order], frequencies / frequencies.sum(), total, distinct, other)

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols and counts of tokens; -1 counts words that aren't common."""
        if not len(self.words):
            return np.zeros(len(tokens), np.int64), np.full(len(tokens), -1)
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        found = self.words[at] == tokens
        return np.where(found, self.symbols[at], len(self.frequencies) - 1), np.where(found, self.counts[at], -1)


def _compressed(texts: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, texts.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(texts)
    return sink.getvalue().to_pybytes()


def _texts(packed: pa.Scalar, to_learn: bool = False) -> pa.RecordBatch:
    """The texts of a block; only those to learn from, if asked."""
    texts = pa.ipc.open_stream(packed.as_buffer()).read_next_batch()
    return texts.filter(texts.column("learns")) if to_learn else texts


def _encode(docs: DataFrame, vocabulary: Vocabulary, may_learn: Column) -> DataFrame:
    """The texts in blocks of a bounded size: ``block``, ``n_tokens``, ``words`` and the packed ``texts``.

    A text has its ``doc_id``, whether the model ``learns`` from it, its
    ``symbols``, its ``others`` (the words without a symbol of their own, as
    places in the block's ``words``) and sums over its common words.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = sent.value
        last = len(v.frequencies) - 1
        first = TaskContext.get().partitionId() << 32
        for block, batch in enumerate(slices(batches, BLOCK_BYTES), first):
            tokens, starts = _tokens(texts_of(batch.column("text")))
            symbols, counts = v.look_up(tokens)
            common, other = counts >= 0, symbols == last
            words, numbers = np.unique(tokens[other], return_inverse=True)
            other_starts = np.concatenate([[0], np.cumsum(other)])[starts]
            columns = {
                "doc_id": batch.column("doc_id"),
                "learns": batch.column("learns"),
                "symbols": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(symbols.astype(np.uint16))),
                "others": pa.ListArray.from_arrays(pa.array(other_starts, pa.int32()), pa.array(numbers.astype(np.int32))),
                "n_tokens": pa.array(np.diff(starts)),
                "n_common": pa.array(np.add.reduceat(common.astype(np.int64), starts[:-1])),
                "logs": pa.array(np.add.reduceat(np.log10(np.maximum(counts, 0) + 1.0), starts[:-1])),
            }
            texts = _compressed(pa.RecordBatch.from_pydict(columns))
            row = {"block": [block], "n_tokens": [len(tokens)], "words": pa.array([words], pa.list_(pa.int64())), "texts": [texts]}
            yield pa.RecordBatch.from_pydict(row)

    learns = F.coalesce(may_learn, F.lit(False)).alias("learns")
    return docs.select("doc_id", "text", learns).mapInArrow(encode, "block long, n_tokens long, words array<long>, texts binary")


@dataclass
class HiddenMarkovModel:
    """Start, transition (from row to column) and emission (a row a symbol) probabilities."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    @cached_property
    def by_state(self) -> tuple[np.ndarray, np.ndarray]:
        """Emissions with a row a state, and transitions from column to row: steps then run over all texts at once."""
        return np.ascontiguousarray(self.emits.T), np.ascontiguousarray(self.moves.T)

    @cached_property
    def for_training(self) -> tuple[np.ndarray, np.ndarray]:
        """The same in single precision, which is enough for expected counts; they are summed in double."""
        return tuple(part.astype(np.float32) for part in self.by_state)

    def with_words(self, ratios: np.ndarray) -> HiddenMarkovModel:
        """The model with further symbols, whose emissions are so many times those of the last one."""
        return HiddenMarkovModel(self.start, self.moves, np.vstack([self.emits, self.emits[-1] * ratios]))

    @cached_property
    def usual(self) -> np.ndarray:
        """The share of each state far from the start of a text."""
        return np.linalg.matrix_power(self.moves, 1024)[0]

    def state_probabilities(self, pieces: np.ndarray, lengths: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How likely each state is at each word (word, state, piece; 0 after a piece's end), and sums for the moves.

        ``pieces`` has a column a piece, the longest first. Those that open a
        text begin with the start probabilities, the others in its middle.
        """
        (steps, width), states = pieces.shape, len(self.start)
        emits, moves = self.for_training
        begin = np.where(opens, self.start[:, None], self.usual[:, None])
        active = [int((lengths > t).sum()) for t in range(steps)]
        forward = np.zeros((steps, states, width), np.float32)
        scale = np.ones((steps, width), np.float32)
        for t, n in enumerate(active):
            now = np.take(emits, pieces[t, :n], axis=1)
            now *= moves @ forward[t - 1, :, :n] if t else begin[:, :n]
            scale[t, :n] = now.sum(axis=0)
            np.divide(now, scale[t, :n], out=forward[t, :, :n])
        moved = np.zeros((states, states))
        back = np.ones((states, width), np.float32)
        for t in range(steps - 1, -1, -1):
            n = active[t]
            if t:
                ahead = np.take(emits, pieces[t, :n], axis=1)
                ahead *= back[:, :n] / scale[t, :n]
                moved += forward[t - 1, :, :n] @ ahead.T
            forward[t, :, :n] *= back[:, :n]  # now the probability of each state at this word
            if t:
                back[:, :n] = moves.T @ ahead
        return forward, moved

    def expected_counts(self, pieces: np.ndarray, lengths: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, ...]:
        """Baum-Welch counts of starts (of texts, not of pieces), moves and emissions."""
        likely, moved = self.state_probabilities(pieces, lengths, opens)
        seen, size = pieces.reshape(-1), len(self.emits)
        emitted = [np.bincount(seen, likely[:, k].reshape(-1), size) for k in range(len(self.start))]
        return likely[0][:, opens].sum(axis=1, dtype=float), self.moves * moved, np.stack(emitted, axis=1)

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The exact log10 probability of each text, all texts a word further at each step."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = offsets[:-1][order], lengths[order]
        result, state = np.zeros(len(order)), None
        emits, moves = self.by_state
        remaining = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
        for t, n in enumerate(remaining.tolist()):
            now = np.take(emits, symbols[starts[:n] + t], axis=1)
            now *= self.start[:, None] if state is None else moves @ state[:, :n]
            total = now.sum(axis=0)
            state = now / total
            result[:n] += np.log10(total)
        out = np.empty_like(result)
        out[order] = result
        return out


def _pieces(symbols: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts cut into pieces of ``PIECE`` words, some thousand at a time: words, lengths, and which open a text."""
    starts = np.concatenate([np.arange(a, b, PIECE) for a, b in zip(offsets, offsets[1:])] or [offsets[:0]])
    ends = np.repeat(offsets[1:], -(-np.diff(offsets) // PIECE))
    lengths = np.minimum(ends - starts, PIECE)
    order = np.argsort(-lengths, kind="stable")
    for i in range(0, len(order), 2000):
        some = order[i : i + 2000]
        at = np.minimum(starts[some] + np.arange(lengths[some[0]])[:, None], len(symbols) - 1)
        yield symbols[at], lengths[some], np.isin(starts[some], offsets)


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = column.offsets.to_numpy().astype(np.int64)
    return column.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]


def train(encoded: DataFrame, vocabulary: Vocabulary, states: int = STATES, rounds: int = ROUNDS) -> HiddenMarkovModel:
    """Baum-Welch over all texts of ``encoded`` to learn from; every partition sends its summed counts, one row a symbol."""
    random, size = np.random.default_rng(11), len(vocabulary.frequencies)
    emits = vocabulary.frequencies[:, None] * random.gamma(1.0, 1.0, (size, states)) + 1e-12
    moves = np.full((states, states), 0.2 / states) + 0.8 * np.eye(states)
    model = HiddenMarkovModel(np.full(states, 1 / states), moves, emits / emits.sum(axis=0))
    for _ in range(rounds):
        sent = encoded.sparkSession.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((size + states + 1, states))
            for packed in (packed for batch in batches for packed in batch.column(0)):
                for pieces in _pieces(*_flat(_texts(packed, to_learn=True).column("symbols"))):
                    start, moved, emitted = sent.value.expected_counts(*pieces)
                    sums += np.vstack([emitted, moved, start])
            seen = np.flatnonzero(sums.any(axis=1))
            columns = [pa.array(seen), *(pa.array(sums[seen, k]) for k in range(states))]
            yield pa.RecordBatch.from_arrays(columns, ["row", *(f"s{k}" for k in range(states))])

        schema = "row long, " + ", ".join(f"s{k} double" for k in range(states))
        parts = encoded.select("texts").mapInArrow(expect, schema)
        summed = parts.groupBy("row").agg(*[F.sum(f"s{k}").alias(f"s{k}") for k in range(states)]).toPandas().to_numpy()
        sums = np.zeros((size + states + 1, states))
        sums[summed[:, 0].astype(int)] = summed[:, 1:]
        emits = sums[:size] + PRIOR * vocabulary.frequencies[:, None]
        moves, start = sums[size:-1] + 1, sums[-1] + 1
        model = HiddenMarkovModel(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))
    return model


def _with_own_symbols(symbols: np.ndarray, numbers: np.ndarray, last: int) -> np.ndarray:
    """``symbols`` with the shared last one replaced by those that follow it, by the words' ``numbers``."""
    own = symbols.astype(np.int64)
    own[symbols == last] = last + 1 + numbers
    return own


def _packed(words: np.ndarray, buckets: int, **values: np.ndarray) -> pa.RecordBatch:
    """A row a ``bucket`` with the lists of its ``words`` and of their values (flat, where a word has several)."""
    order = np.argsort(words % buckets, kind="stable")
    used, starts = np.unique(words[order] % buckets, return_index=True)
    offsets = np.append(starts, len(order))

    def lists(column: np.ndarray) -> pa.Array:
        width = column.shape[1] if column.ndim > 1 else 1
        return pa.ListArray.from_arrays(pa.array(offsets * width, pa.int32()), pa.array(column[order].reshape(-1)))

    columns = [pa.array(used), *map(lists, (words, *values.values()))]
    return pa.RecordBatch.from_arrays(columns, ["bucket", "words", *values])


def _summed(words: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every word once, in order, with the sums of its values."""
    order = np.argsort(words, kind="stable")
    starts = np.flatnonzero(np.diff(words[order], prepend=-1))
    return words[order][starts], *(np.add.reduceat(v[order], starts) if len(starts) else v for v in values)


def _as_shares(counts: np.ndarray, n: np.ndarray) -> np.ndarray:
    """State counts of words that occur ``n`` times as shares in half precision, which Spark carries as short integers."""
    return (counts / n[:, None]).astype(np.float16).view(np.int16)


def _as_counts(shares: np.ndarray, n: np.ndarray) -> np.ndarray:
    return shares.view(np.float16).reshape(len(n), -1).astype(float) * n[:, None]


def learn_other_words(encoded: DataFrame, model: HiddenMarkovModel, buckets: int) -> tuple[DataFrame, np.ndarray]:
    """The expected counts of the words without a symbol, and each state's share of them all.

    The table has a row a ``bucket`` of word hashes: its ``words`` in order,
    how often each occurs (``n``) and the ``shares`` of its states.
    """
    sent, last, states = encoded.sparkSession.sparkContext.broadcast(model), len(model.emits) - 1, len(model.start)
    none = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, states))

    def count(words: np.ndarray, packed: pa.Scalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        texts = _texts(packed, to_learn=True)
        (symbols, offsets), (numbers, _) = _flat(texts.column("symbols")), _flat(texts.column("others"))
        places, likely = [numbers[:0]], [np.zeros((states, 0), np.float32)]
        for pieces, lengths, opens in _pieces(_with_own_symbols(symbols, numbers, last), offsets):
            at = np.flatnonzero(pieces > last)
            found, _ = sent.value.state_probabilities(np.minimum(pieces, last), lengths, opens)
            likely.append(np.stack([found[:, k].reshape(-1)[at] for k in range(states)]))
            places.append(pieces.reshape(-1)[at] - last - 1)
        which = np.concatenate(places)
        sums = np.stack([np.bincount(which, row, len(words)) for row in np.concatenate(likely, axis=1)], axis=1)
        n = np.bincount(numbers, minlength=len(words))
        return words[n > 0], n[n > 0], sums[n > 0]

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = none
        for words, packed in (row for batch in batches for row in zip(*batch.columns)):
            counted = count(words.values.to_numpy(), packed)
            held = _summed(*(np.concatenate(pair) for pair in zip(held, counted)))
            if len(held[0]) >= HELD_WORDS:
                yield _packed(held[0], buckets, n=held[1], shares=_as_shares(held[2], held[1]))
                held = none
        yield _packed(held[0], buckets, n=held[1], shares=_as_shares(held[2], held[1]))

    def add(bucket: pa.Table) -> pa.Table:
        words, n, shares = (_flat(bucket.column(c).combine_chunks())[0] for c in ("words", "n", "shares"))
        words, n, sums = _summed(words, n, _as_counts(shares, n))
        row = _packed(words, buckets, n=n, shares=_as_shares(sums, n))
        return pa.Table.from_batches([row]).append_column("totals", pa.array([sums.sum(axis=0)]))

    schema = "bucket long, words array<long>, n array<long>, shares array<short>"
    parts = encoded.select("words", "texts").mapInArrow(expect, schema)
    counts = staged(parts.groupBy("bucket").applyInArrow(add, f"{schema}, totals array<double>"), "word-states")
    totals = np.array([x or 0.0 for x in counts.agg(*[F.sum(F.col("totals")[k]) for k in range(states)]).first()])
    return counts.drop("totals"), np.maximum(totals / max(totals.sum(), 1.0), 1e-12)


def look_up_words(encoded: DataFrame, counts: DataFrame, buckets: int) -> DataFrame:
    """For each ``place`` (a block) and ``bucket``: ``n`` and ``shares`` of the block's words there, in their order.

    Words that weren't learned have 0 in both.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, words in (row for batch in batches for row in zip(*batch.columns)):
            asked = _packed(words.values.to_numpy(), buckets)
            yield asked.append_column("place", pa.array([block.as_py()] * asked.num_rows, pa.int64()))

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        words, ends = _flat(asked.column("words").combine_chunks()) if asked.num_rows else (np.zeros(0, np.int64), np.zeros(1, int))
        n, shares = np.zeros(len(words), np.int64), np.zeros((len(words), STATES), np.int16)
        if known.num_rows:
            have, counted, parts = (_flat(known.column(c).combine_chunks())[0] for c in ("words", "n", "shares"))
            at = np.minimum(np.searchsorted(have, words), len(have) - 1)
            found = have[at] == words
            n[found], shares[found] = counted[at[found]], parts.reshape(len(have), -1)[at[found]]
        lists = [(ends, n), (ends * STATES, shares.reshape(-1))]
        columns = [pa.ListArray.from_arrays(pa.array(o, pa.int32()), pa.array(v)) for o, v in lists]
        return pa.Table.from_arrays([asked.column("place"), asked.column("bucket"), *columns], ["place", "bucket", "n", "shares"])

    asked = encoded.select("block", "words").mapInArrow(ask, "bucket long, words array<long>, place long")
    schema = "place long, bucket long, n array<long>, shares array<short>"
    return asked.groupBy("bucket").cogroup(counts.groupBy("bucket")).applyInArrow(answer, schema)


def score_texts(docs: DataFrame, may_learn: Column) -> DataFrame:
    """Every row's ``doc_id``, token counts, unigram ``base_score`` and model ``score`` (log10 probabilities).

    Model and counts come from all rows for which ``may_learn``, a condition
    on ``doc_id``, holds. Null texts are empty ones: their only token is the
    end. Words are compared by 63-bit hashes. Rows that repeat an id are
    scored, and learned from, each on its own.

    A word without a symbol is so many times likelier than an unseen word in
    a state as its expected count there, smoothed by one more occurrence of
    every word, which is spread over the states like all of them.
    """
    context = docs.sparkSession.sparkContext
    v = Vocabulary.of(staged(count_tokens_of(docs.filter(may_learn)), "word-counts"))
    encoded = staged(_encode(docs, v, may_learn), "encoded-texts")
    tokens = encoded.agg(F.sum("n_tokens")).first()[0] or 0
    to_learn = encoded.coalesce(max(2 * context.defaultParallelism, tokens // TASK_TOKENS))
    trained = train(to_learn, v)
    buckets = 1 + tokens // BUCKET_TOKENS
    learned, state_shares = learn_other_words(to_learn, trained, buckets)
    model, last = context.broadcast(trained), len(trained.emits) - 1

    def forward(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        texts, words = _texts(blocks.column("texts")[0]), blocks.column("words")[0].values.to_numpy()
        (symbols, offsets), (numbers, ends) = _flat(texts.column("symbols")), _flat(texts.column("others"))
        ratios, counts = np.ones((len(words), len(state_shares))), np.zeros(len(words), np.int64)
        if len(words):
            n, shares = (_flat(answers.sort_by("bucket").column(c).combine_chunks())[0] for c in ("n", "shares"))
            order = np.argsort(words % buckets, kind="stable")
            counts[order], ratios[order] = n, _as_counts(shares, n) / state_shares + 1
        own = model.value.with_words(ratios)
        likelihoods = own.log10_likelihoods(_with_own_symbols(symbols, numbers, last), offsets)
        text, n = np.repeat(np.arange(texts.num_rows), np.diff(ends)), counts[numbers]
        logs, seen = (np.bincount(text, values, texts.num_rows) for values in (np.log10(n + 1), n > 0))
        more = [pa.array(likelihoods), pa.array(logs.astype(float)), pa.array(seen.astype(np.int64))]
        return pa.Table.from_arrays([*texts.select(columns).columns, *more], [*columns, "chain", "other_logs", "n_seen"])

    columns = ["doc_id", "n_tokens", "n_common", "logs"]
    kinds = {"n_tokens": "long", "n_common": "long", "logs": "double", "chain": "double", "other_logs": "double", "n_seen": "long"}
    schema = docs.select("doc_id", *[F.lit(None).cast(kind).alias(name) for name, kind in kinds.items()]).schema
    answers = look_up_words(encoded, learned, buckets).groupBy("place")
    chained = encoded.select("block", "words", "texts").groupBy("block").cogroup(answers).applyInArrow(forward, schema)
    base = F.col("logs") + F.col("other_logs") - F.col("n_tokens") * float(np.log10(v.total + v.distinct + 1))
    score = F.col("chain") - (F.col("n_tokens") - F.col("n_common")) * float(np.log10(v.other_mass))
    return chained.select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + F.col("n_seen")).alias("n_known"),
        F.lit(v.total).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        score.alias("score"),
    )


def text_likelihoods_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likelihood under a model of the documents that aren't held out (one id in seven is)."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    scores = score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
