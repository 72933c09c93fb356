"""The corpus operators against plain Python over small, made-up texts, odd rows included."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from paylens.llm import (
    decontamination,
    license_scan,
    lm_scoring,
    near_duplicates,
    quality_classifier,
    quality_rules,
    sharding,
    source_mixing,
    substring_dedup,
    token_rollups,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_documents(seed=1, size=120):
    """Random texts with copies, near copies, shared passages, and null, empty, spaced and very long ones."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "Ünd", "The", "the", "a|b", "c#"]
    passage = " ".join(rng.choices(vocabulary, k=40))
    texts = [None, "", " \t\n ", "one", "One two", " x y z", " ".join(rng.choices(vocabulary, k=30_000))]
    while len(texts) < size:
        words = rng.choices(vocabulary, k=rng.randint(3, 200))
        text = "\n".join(" ".join(words[i : i + 12]) for i in range(0, len(words), 12))
        texts += [text, text] if rng.random() < 0.1 else [text]
        if rng.random() < 0.2:
            texts.append(" ".join(words[:-1] + ["other"]))
        if rng.random() < 0.2:
            texts.append(f"{' '.join(words[:9])} {passage}  {' '.join(words[9:])}")
    sources = ["b", "a", None, "é", ""]
    return [(i * 3, text, sources[min(rng.randint(0, 8), 4)]) for i, text in enumerate(texts)]


DOCUMENTS = made_up_documents()
TEXTS = {i: t or "" for i, t, _ in DOCUMENTS}


@pytest.fixture(scope="session")
def folder(save):
    long_text = TEXTS[18].split()
    items = [
        (0, " ".join(long_text[100:140])),
        (1, "one"),
        (2, None),
        (3, " ".join(long_text[120:129])),
        (10, TEXTS[30].upper()),
        (11, "no such words anywhere in the texts of this test at all"),
    ]
    labels = [(i, int(i % 2), 0 if i % 5 else 1) for i, _, _ in DOCUMENTS[::2]] + [(-1, None, None)]
    return save(
        DOCUMENTS,
        benchmark=(items, "item_id long, text string"),
        labels=(labels, "doc_id long, quality long, toxic long"),
    )


@pytest.fixture(scope="session")
def empty(save):
    return save([], benchmark=([], "item_id long, text string"), labels=([], "doc_id long, quality long, toxic long"))


def by_id(df):
    rows = {r.doc_id: r for r in df.collect()}
    assert set(rows) == set(TEXTS)
    return rows


def test_passages_match_brute_force(spark, folder):
    first, words = {}, {i: WORD.findall(t) for i, t in TEXTS.items()}
    for i in sorted(words):
        for at in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][at : at + 13]), i)
    removed = 0
    for i, row in by_id(substring_dedup.repeated_passages_job(spark, folder)).items():
        hit = set()
        for at in range(len(words[i]) - 12):
            if first[tuple(words[i][at : at + 13])] < i:
                hit.update(range(at, at + 13))
        kept = " ".join(w for at, w in enumerate(words[i]) if at not in hit)
        assert (row.n_words, row.n_removed) == (len(words[i]), len(hit))
        assert row.kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        removed += len(hit)
    assert removed > 100


def test_passages_over_more_levels(spark, folder):
    assert substring_dedup.levels_to(30) == [8, 15, 30]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    words = {i: WORD.findall(t) for i, t in TEXTS.items()}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - 29):
            first.setdefault(tuple(words[i][at : at + 30]), i)
    for row in substring_dedup.repeated_passages(docs, 30).collect():
        hit = set()
        for at in range(len(words[row.doc_id]) - 29):
            if first[tuple(words[row.doc_id][at : at + 30])] < row.doc_id:
                hit.update(range(at, at + 30))
        assert {w for r in row.removed for w in range(r.start, r.end)} == hit


def test_passages_with_text_ids_and_without_id(spark):
    shared = " ".join(f"w{i}" for i in range(20))
    rows = [("a", f"one {shared}"), ("b", f"{shared} two"), ("c", f"{shared} three"), (None, f"{shared} four"), ("d", None)]
    for parts in (1, 4):
        docs = spark.createDataFrame(rows, "doc_id string, text string").repartition(parts)
        removed = {row.doc_id: row.n_removed for row in substring_dedup.repeated_passages(docs).collect()}
        assert removed == {"a": 0, "b": 20, "c": 20, None: 0, "d": 0}


def test_passages_of_rows_that_share_an_id(spark):
    shared = " ".join(f"w{i}" for i in range(20))
    rows = [(1, shared), (1, shared), (2, "four words of text"), (2, f"{shared} more"), (None, shared), (None, shared), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = [(r.doc_id or 0, r.n_words, r.n_removed) for r in substring_dedup.repeated_passages(docs).collect()]
    assert sorted(found) == [(0, 20, 0), (0, 20, 0), (1, 20, 0), (1, 20, 20), (2, 4, 0), (2, 21, 20), (3, 0, 0), (3, 0, 0)]


def test_quality_measures_match_brute_force(spark, folder):
    for i, row in by_id(quality_rules.quality_rules_job(spark, folder)).items():
        text, words = TEXTS[i], WORD.findall(TEXTS[i])
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[at : at + 3]) for at in range(len(words) - 2)]
        times = Counter(windows)
        again = {at + k for at, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_lines_that_fail_are_removed(spark):
    good = "\n".join(" ".join(f"new{i}x{k}" for k in range(9)) + "." for i in range(10))
    menu, loud, noise = "home | news | sport | about", "BUY NOW!! CHEAP!! OFFERS!!", "so** much## noise$$ here%%"
    rows = [(1, "\n".join([good, menu, loud, noise, good.split("\n")[0]]), 5),
            (2, "\n".join([f"{loud} {i}" for i in range(40)]), 5), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    assert [tuple(r) for r in quality_rules.clean_documents(docs).collect()] == [(1, good, 5)]


def test_boilerplate_lines_are_removed(spark):
    prose = [" ".join(f"new{i}x{k}" for k in range(12)) + "." for i in range(10)]
    prose += ["She wanted to read more books.", "Cookies and tea were served, and nobody had to subscribe to that view."]
    # Made-up notices.
    notices = [
        "All rights reserved.", "© 2020 Example. Tous droits réservés.", "We use cookies to improve this site.",
        "Diese Website verwendet Cookies.", "Subscribe to our newsletter!", "Read more »", "Weiterlesen ...", "Leer más", "Mentions légales",
    ]
    docs = spark.createDataFrame([(1, "\n".join(prose[:5] + notices + prose[5:]))], "doc_id long, text string")
    assert quality_rules.clean_documents(docs).first().text.split("\n") == prose


def test_contamination_matches_brute_force(spark, folder):
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = {r.item_id: split.findall((r.text or "").translate(LOWER)) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    windows = defaultdict(set)
    for item, words in items.items():
        size = min(10, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[at : at + size])].add(str(item))
    found = 0
    for i, row in by_id(decontamination.contamination_job(spark, folder)).items():
        words, hit, own = split.findall(TEXTS[i].translate(LOWER)), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) in windows:
                    hit.update(range(at, at + size))
                    own |= windows[tuple(words[at : at + size])]
        digest = hashlib.sha256(",".join(sorted(own)).encode()).hexdigest()
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated) == (
            len(words), len(hit), len(own), digest, bool(hit)
        )
        found += len(own)
    assert found == 5


def test_benchmark_in_many_blocks(spark, folder, monkeypatch):
    whole = {r.doc_id: r for r in decontamination.contamination_job(spark, folder).collect()}
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 100)
    assert {r.doc_id: r for r in decontamination.contamination_job(spark, folder).collect()} == whole


def test_windows_longer_than_the_sorted_words(spark):
    words = [f"w{i}" for i in range(60)]
    docs = spark.createDataFrame([(1, " ".join(["a", *words[:45], "b"])), (2, " ".join(words[:39]))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, benchmark, window=40).collect()] == [2]


def brute_fingerprint(text):
    words = WORD.findall(text.translate(LOWER))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(prints, max_bits):
    root = {i: i for i in prints}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= max_bits:
            x, y = sorted((top(a), top(b)))
            root[y] = x
    return {i: top(i) for i in prints}


def test_near_duplicates_match_brute_force(spark, folder):
    prints = {i: brute_fingerprint(t) for i, t in TEXTS.items()}
    groups = reachable(prints, 2)
    for i, row in by_id(near_duplicates.near_duplicates_job(spark, folder)).items():
        assert (row.fingerprint, row.component_id) == (f"{prints[i]:016x}", groups[i])


@pytest.mark.parametrize("crowded", [1, 32])
@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_links_keep_every_group(spark, monkeypatch, crowded, max_bits):
    monkeypatch.setattr(near_duplicates, "CROWDED_KEY", crowded)
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(4)]
    values = {c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ rng.choice([0, 1 << 5]) for c in centres for _ in range(40)}
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = near_duplicates.link_fingerprints(spark.createDataFrame(signed, "print long"), max_bits)
    roots = {r.node: r.root for r in near_duplicates.connected_components(links).collect()}
    ours, theirs = defaultdict(set), defaultdict(set)
    for v in values:
        s = v - (1 << 64) if v >> 63 else v
        ours[roots.get(s, s)].add(v)
    for v, g in reachable({v: v for v in values}, max_bits).items():
        theirs[g].add(v)
    assert sorted(map(sorted, ours.values())) == sorted(map(sorted, theirs.values()))


def test_one_document_of_a_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(4, text, 1), (2, text, 2), (2, text, 2), (9, "something else entirely", 3), (None, text, 4), (None, None, 5)]
    rows += [(2, "another text under the same id", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print int")
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["print"] for r in kept.collect()) == [2, 3, 4, 5, 6]


def test_mix_meets_its_targets(spark, folder):
    rows = by_id(source_mixing.source_mix_job(spark, folder))
    again = by_id(source_mixing.source_mix_job(spark, folder))
    assert rows == again
    source = {i: s for i, _, s in DOCUMENTS}
    sizes = Counter()
    for i, t in TEXTS.items():
        sizes[source[i]] += len(WORD.findall(t))
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(names)}
    target, free, left = {}, set(names), 1.5 * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > 2 * sizes[s]}
        for s in full or free:
            target[s] = 2 * sizes[s] if full else level * weight[s]
        left, free = left - sum(target[s] for s in full), free - full if full else set()
    taken, largest = Counter(), Counter()
    for i, row in rows.items():
        assert row["size"] == len(WORD.findall(TEXTS[i])) and row.source_size == sizes[source[i]]
        assert math.isclose(row.target, target[source[i]])
        assert row.taken <= 2 * row["size"] and (not row["size"] or row.taken % row["size"] == 0)
        taken[source[i]] += row.taken
        largest[source[i]] = max(largest[source[i]], row["size"])
    for s in names:
        assert abs(taken[s] - target[s]) <= largest[s] * 2


def test_mixed_rows_keep_their_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({name: F.lit("own") for name in ("copies", "_copies", "_copy", "_mixed", "doc")})
    mixed = source_mixing.mix_sources(docs)
    plan = {(r.doc_id): r.copies for r in source_mixing.mix_plan(docs).collect()}
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({i: n for i, n in plan.items() if n})


def test_shards_are_even_and_gapless(spark, folder, monkeypatch):
    monkeypatch.setattr("paylens.llm.texts.ROWS_PER_GROUP", 10)
    rows = by_id(sharding.document_shards_job(spark, folder))
    slots, sizes = defaultdict(list), Counter()
    for i, row in rows.items():
        data = TEXTS[i].encode()
        assert (row["size"], row.text_crc32, row.law) == (len(data) + 1, zlib.crc32(data), "bytes")
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) <= set(range(16))


def test_equal_documents_fill_shards_evenly(spark):
    docs = spark.createDataFrame([(i, "x" * 99, None) for i in range(1000)], "doc_id long, text string, lang string")
    counts = Counter(r.shard for r in sharding.shard_documents(docs, 7).collect())
    assert set(counts) == set(range(7)) and max(counts.values()) - min(counts.values()) <= 12


def test_likelihoods(spark, folder):
    rows = by_id(lm_scoring.text_likelihoods_job(spark, folder))
    tokens = {i: [*WORD.findall(t.translate(LOWER)), None] for i, t in TEXTS.items()}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in TEXTS}
    counts = Counter(w for i, t in tokens.items() if not held_out[i] for w in t)
    total = sum(counts.values())
    for i, row in rows.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[i])
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held_out[i], len(tokens[i]), total)
        assert row.n_known == sum(counts[w] > 0 for w in tokens[i])
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        assert math.isfinite(row.score) and row.score < 0


def test_words_without_a_symbol_have_emissions_of_their_own(spark, monkeypatch):
    # Two topics. Their rare words are equally frequent, so only the topic tells which of them fits a text.
    monkeypatch.setattr(lm_scoring, "SYMBOLS", 9)
    rng = random.Random(4)

    def text(topic, rare):
        return " ".join(rng.choice([f"{topic}{rng.randrange(4)}"] * 3 + [f"{rare}x{rng.randrange(20)}"]) for _ in range(80))

    rows = [(i, text("ab"[i % 2], "ab"[i % 2])) for i in range(400)]
    common = [f"{'ab'[i % 2]}{i % 4}" for i in range(0, 60, 2)]
    rows += [(1000, " ".join(f"{w} ax{i % 20}" for i, w in enumerate(common))), (1001, " ".join(f"{w} bx{i % 20}" for i, w in enumerate(common)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r.doc_id: r.score for r in lm_scoring.score_texts(docs, F.col("doc_id") < 1000).collect()}
    assert scores[1000] > scores[1001] + 5


def test_forward_recursion_is_exact():
    import numpy as np

    rng = np.random.default_rng(0)
    draw = lambda *shape: rng.dirichlet(np.ones(shape[-1]), shape[:-1] or None)
    model = lm_scoring.HiddenMarkovModel(draw(3), draw(3, 3), draw(3, 5).T)
    texts = [[0], [1, 4, 2], [2, 2], [3, 0, 1, 1, 4]]

    def likelihood(text):
        state = model.start * model.emits[text[0]]
        for symbol in text[1:]:
            state = (state @ model.moves) * model.emits[symbol]
        return math.log10(state.sum())

    symbols, offsets = np.concatenate(texts), np.cumsum([0, *map(len, texts)])
    assert np.allclose(model.log10_likelihoods(symbols, offsets), [likelihood(t) for t in texts])
    # Expected counts: one start a text, one emission a word, one move between neighbours.
    start, moves, emitted = model.expected_counts(*next(lm_scoring._pieces(symbols, offsets)))
    assert np.allclose([start.sum(), emitted.sum(), moves.sum()], [4, 11, 7])
    assert np.allclose(emitted.sum(axis=1), np.bincount(symbols, minlength=5))


def test_only_the_first_piece_of_a_text_counts_as_a_start(monkeypatch):
    import numpy as np

    monkeypatch.setattr(lm_scoring, "PIECE", 4)
    model = lm_scoring.HiddenMarkovModel(np.array([1.0, 0.0]), np.full((2, 2), 0.5), np.array([[0.9, 0.1], [0.1, 0.9]]))
    symbols, offsets = np.array([0, 1, 1, 1, 1, 1, 1, 1, 1, 0]), np.array([0, 9, 10])
    start, moves, emitted = model.expected_counts(*next(lm_scoring._pieces(symbols, offsets)))
    assert np.allclose(start, [2, 0]) and np.isclose(emitted.sum(), 10)
    # The second and third piece begin with symbol 1, which state 1 is likelier to emit.
    assert emitted[1, 1] > emitted[1, 0]


def test_classifier_ranks_held_out_texts(spark, save):
    rng = random.Random(5)
    good = [" ".join(rng.choices(["plain", "words", "of", "some", "story", "here."], k=60)) for _ in range(300)]
    bad = [" ".join(w + "$$" for w in t.split()) for t in good]
    texts = [t for pair in zip(good, bad) for t in pair] + [None, "", "x" * 500_000]
    labels = [(i, 1 - i % 2) for i in range(600)]
    folder = save([(i, t, "s") for i, t in enumerate(texts)], labels=(labels, "doc_id long, quality long"))
    rows = quality_classifier.quality_scores_job(spark, folder).collect()
    assert len(rows) == 603 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 600]
    assert len(held) > 100 and sum(r.predicted == 1 - r.doc_id % 2 for r in held) > 0.97 * len(held)


def test_isotonic_pools_falling_neighbours():
    import numpy as np

    assert quality_classifier.isotonic(np.array([1.0, 3, 2, 0, 5]), np.array([1.0, 1, 1, 2, 1])).tolist() == [1, 1.25, 1.25, 1.25, 5]


def test_ledger_commits_each_batch_once(spark, tmp_path):
    ledger = token_rollups.TokenLedger(spark, str(tmp_path / "ledger"))
    assert ledger.totals().count() == 0
    schema = "source string, lang string, tokenizer string, n_tokens long"
    docs = spark.createDataFrame([("a", "en", "v1", 5), ("a", "en", "v1", 7), (None, "en", "v1", 0)], schema)
    revised = spark.createDataFrame([("a", "en", "v2", 6)], schema)
    assert ledger.commit("load", token_rollups.signed_changes(None, docs))
    assert not ledger.commit("load", token_rollups.signed_changes(None, docs))
    assert ledger.commit("revise", token_rollups.signed_changes(docs.filter("n_tokens = 5"), revised))
    assert ledger.commit("delete", token_rollups.signed_changes(docs.filter("source IS NULL"), None))
    assert sorted(map(tuple, ledger.totals().collect())) == [("a", "en", "v1", 1, 7), ("a", "en", "v2", 1, 6)]


def test_a_commit_that_was_cut_off_is_made_again(spark, tmp_path, monkeypatch):
    ledger = token_rollups.TokenLedger(spark, str(tmp_path / "ledger"))
    docs = spark.createDataFrame([("a", "en", "v1", 5)], "source string, lang string, tokenizer string, n_tokens long")
    path, calls = ledger._path, []

    def cut_off(name):
        calls.append(name)
        if name.startswith("drafts/"):
            raise KeyboardInterrupt
        return path(name)

    monkeypatch.setattr(ledger, "_path", cut_off)
    with pytest.raises(KeyboardInterrupt):
        ledger.commit("load", token_rollups.signed_changes(None, docs))
    monkeypatch.undo()
    assert ledger.totals().count() == 0
    assert ledger.commit("load", token_rollups.signed_changes(None, docs))
    assert [tuple(r) for r in ledger.totals().collect()] == [("a", "en", "v1", 1, 5)]


def test_tokens_are_counted_per_group(spark, folder):
    """Every text counted by itself with each vocabulary."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")]
    first, second = (token_rollups._encoding(open(f, "rb").read()) for f in files)
    labels = {i: (i % 2, 0 if i % 5 else 1) for i, _, _ in DOCUMENTS[::2]}
    expected = defaultdict(lambda: [0, 0])
    for i, text, source in DOCUMENTS:
        quality, toxic = labels.get(i, (1, 0))
        if not toxic:
            name, encoding = ("byte_bpe_50k", first) if quality else ("byte_bpe_multi_50k", second)
            expected[source, "en", name][0] += 1
            expected[source, "en", name][1] += len(encoding.encode_ordinary(text or ""))
    rows = token_rollups.token_totals_job(spark, folder).collect()
    assert {(r.source, r.lang, r.tokenizer): [r.n_docs, r.n_tokens] for r in rows} == expected


def test_token_totals_add_up(spark, folder):
    assert sum(r.n_docs for r in token_rollups.token_totals_job(spark, folder).collect()) == len(TEXTS) - sum(
        1 for i, _, _ in DOCUMENTS[::2] if i % 5 == 0
    )


def test_licences_are_stated_or_inherited(spark):
    # Made-up files.
    rows = [
        ("a/LICENSE", "Licensed under the Apache License, Version 2.0."),
        ("a/b/c/x.py", "no statement here"),
        ("a/b/y.py", "code\nReleased under the MIT License.\ncode"),
        ("a/b/d/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        ("a/b/d/z.py", None),
        ("ab/x.py", ""),
        (None, "Released under the MIT License."),
    ]
    files = spark.createDataFrame([(*r, 1) for r in rows], "path string, text string, granted int")
    found = {r.path: (r.licences, r.origin) for r in license_scan.scan_licences(files).collect()}
    assert found == {
        "a/LICENSE": (["Apache-2.0"], "own"),
        "a/b/c/x.py": (["Apache-2.0"], "inherited"),
        "a/b/y.py": (["MIT"], "own"),
        "a/b/d/COPYING": (["GPL-3.0"], "own"),
        "a/b/d/z.py": (["GPL-3.0"], "inherited"),
        "ab/x.py": (None, None),
        None: (None, None),
    }


@pytest.fixture(scope="session")
def licence_of(spark):
    def match(statements):
        rows = license_scan.match_statements(spark.createDataFrame([(s,) for s in statements], "statement string"))
        return {r.statement: r.licence for r in rows.collect()}

    return match


def test_common_licence_statements(licence_of):
    stated = {
        "Licensed under the MIT License": "MIT",
        "MIT License": "MIT",
        "The MIT License (MIT)": "MIT",
        "// SPDX-License-Identifier: MIT": "MIT",
        "This project is licensed under the terms of the MIT license - see LICENSE for details": "MIT",
        "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "BSD 3-Clause License": "BSD-3-Clause",
        "Mozilla Public License Version 2.0": "MPL-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\");": "Apache-2.0",
        "GNU GENERAL PUBLIC LICENSE": "GPL-1.0-or-later",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007": "GPL-3.0",
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007": "AGPL-3.0",
        "Distributed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "Creative Commons Attribution 4.0 International Public License": "CC-BY-4.0",
        "Licensed under the GPLv3": "GPL-3.0",
        "BSD 2-Clause License": "BSD-2-Clause",
        "SPDX-License-Identifier: BSD-2-Clause": "BSD-2-Clause",
        "ISC License": "ISC",
        "SPDX-License-Identifier: ISC": "ISC",
        "This is free and unencumbered software under the Unlicense": "Unlicense",
    }
    others = ["Copyright MIT 2020", "The software was licensed to MIT", "Show your licence, version 2 of the form, on page 3"]
    assert licence_of([*stated, *others]) == stated


def test_every_licence_of_an_expression_counts(spark):
    # Made-up files.
    rows = [("a.c", "// SPDX-License-Identifier: MIT OR Apache-2.0\nint x;"), ("b.c", "/* c */\n# spdx-license-identifier: (BSD-2-Clause and ISC)"),
            ("c.c", "// SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note"), ("d.c", ""), ("e.c", "word " * 300_000 + "\nMIT License")]
    found = {r.path: r.licences for r in license_scan.scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {"a.c": ["Apache-2.0", "MIT"], "b.c": ["BSD-2-Clause", "ISC"], "c.c": ["GPL-2.0"], "d.c": None, "e.c": ["MIT"]}
    assert license_scan.scan_licences(spark.createDataFrame([], "path string, text string")).count() == 0


def test_similarity_is_the_cosine_of_weighted_terms(spark):
    templates = {"A": ["one two three", "two three four five"], "B": ["three four", "one two one two one"]}
    texts = ["one two three", "one two one two six", "four five six seven three four", "one", ""]

    def vector(text):
        words = text.split()
        counts = Counter(zip(words, words[1:]))
        holding = {t: sum(any(t in zip(w, w[1:]) for w in map(str.split, ts)) for ts in templates.values()) for t in counts}
        return {t: (1 + math.log(n)) * (math.log(3 / (holding[t] + 0.5)) if holding[t] else 0.5) for t, n in counts.items()}

    def cosine(a, b):
        return sum(w * b.get(t, 0) for t, w in a.items()) / math.sqrt(sum(w * w for w in a.values()) * sum(w * w for w in b.values()))

    expected = {}
    for text in texts:
        if vector(text):
            least, name = min((-round(cosine(vector(text), vector(t)), 9), name) for name, ts in templates.items() for t in ts)
            if least <= -license_scan.MIN_SIMILARITY:
                expected[text] = (name, pytest.approx(-least))
    frame = spark.createDataFrame([(t,) for t in texts], "text string").selectExpr("text", "text AS id")
    assert {r.id: (r.licence, r.similarity) for r in license_scan.most_similar(frame, "id", templates).collect()} == expected
    assert len(expected) == 2


def test_licence_texts_and_headers(spark):
    # Made-up files around real licence texts.
    text = {path.stem: path.read_text() for path in license_scan.TEXTS.glob("*.txt")}
    commented = "\n".join(f"# {line}" for line in license_scan.NOTICES["GPL-3.0"].split("\n"))
    affero = text["GPL-3.0"].replace("GNU GENERAL PUBLIC LICENSE", "GNU AFFERO GENERAL PUBLIC LICENSE", 1)
    untitled = text["MIT"].split("\n", 1)[1]
    rows = [(f"{name}/LICENSE", body) for name, body in text.items()]
    rows += [("AGPL-3.0/COPYING", affero), ("MIT/a/LICENSE.txt", untitled), ("GPL-3.0/x/y.py", f"#!/bin/sh\n{commented}\n\nrun()")]
    rows += [("Apache-2.0/a.c", f"/*\n * {license_scan.NOTICES['Apache-2.0']}\n */\nint main() {{}}"), ("GPL-3.0/z.py", "run()")]
    both = ("both/LICENSE", f"{text['MIT']}\n\n{text['Apache-2.0']}")
    files = spark.createDataFrame([*rows, both], "path string, text string")
    found = {r.path: r.licences for r in license_scan.scan_licences(files).collect()}
    assert found == {path: [path.split("/")[0]] for path, _ in rows} | {"both/LICENSE": ["Apache-2.0", "MIT"]}


JOBS = [
    lm_scoring.text_likelihoods_job,
    substring_dedup.repeated_passages_job,
    quality_rules.quality_rules_job,
    source_mixing.source_mix_job,
    quality_classifier.quality_scores_job,
    token_rollups.token_totals_job,
    decontamination.contamination_job,
    near_duplicates.near_duplicates_job,
    sharding.document_shards_job,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_empty_results(spark, empty, job):
    assert job(spark, empty).count() == 0
