"""Groups of similar documents against a comparison of all pairs of small, made-up texts."""

import random
import re
from itertools import combinations

import pytest

from paylens.llm import shingle_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = WORD.findall((text or "").translate(LOWER))
    size = min(5, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def brute_force(docs, similarity=80):
    sets, root = [shingles(t) for _, t in docs], list(range(len(docs)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(docs)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= similarity * len(sets[i] | sets[j]):
            root[top(j)] = top(i)
    least = {}
    for i, (doc_id, _) in enumerate(docs):
        least[top(i)] = min(least.get(top(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), least[top(i)]) for i, (doc_id, _) in enumerate(docs))


def made_up_documents():
    """Families of texts with ever more words changed, a passage that many texts share, and odd texts."""
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(300)]
    passage, texts = rng.choices(vocabulary, k=60), []
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.randint(5, 150))
        for _ in range(rng.randint(1, 12)):
            texts.append(" ".join(words))
            if rng.random() < 0.7:
                words = list(words)
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(" ".join(passage + rng.choices(vocabulary, k=rng.randint(0, 30))))
    texts += [texts[0].upper(), None, "", " \n", "one two", "one  two", "two", "a b c d e", "a b c d", " ".join(vocabulary * 60)]
    rng.shuffle(texts)
    return list(enumerate(texts, 5)) + [(7, texts[9])]


@pytest.mark.parametrize("row_block", [2_000_000, 900])
@pytest.mark.parametrize("similarity", [80, 60])
def test_groups_match_brute_force(spark, monkeypatch, row_block, similarity):
    monkeypatch.setattr(shingle_join, "ROW_BLOCK", row_block)  # with small blocks, chains are cut
    monkeypatch.setattr(shingle_join, "COMMON_ROWS", row_block // 9)
    docs = made_up_documents()
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, root int").repartition(4)
    found = shingle_join.shingle_groups(frame, similarity=similarity)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, found.collect())) == brute_force(docs, similarity)


def test_a_large_group_is_joined(spark, monkeypatch):
    # Each text has a word of its own, so that many differ from each other and all belong together.
    monkeypatch.setattr(shingle_join, "ROW_BLOCK", 4000)
    monkeypatch.setattr(shingle_join, "COMMON_ROWS", 500)
    words = [f"w{i}" for i in range(80)]
    docs = [(i, " ".join(words[: i % 80] + [f"own{i % 300}"] + words[i % 80 + 1 :])) for i in range(600)]
    found = shingle_join.shingle_groups(spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == brute_force(docs)


def test_no_documents(spark):
    assert shingle_join.shingle_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = spark.createDataFrame([(3, None), (None, None), (None, "a b"), (4, "a b")], "doc_id long, text string")
    found = shingle_join.shingle_groups(rows).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(3, 0, 3), (None, 0, None), (None, 1, 4), (4, 1, 4)], key=str)
