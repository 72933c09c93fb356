"""Spelling variants against a comparison of all pairs of small, made-up words."""

import random

from paylens.llm import spelling_variants


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(words, ratio=10):
    near = {w: [v for v in words if one_apart(v, w)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= ratio * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def test_forms_match_brute_force(spark):
    rng = random.Random(2)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 6))): 10 ** rng.randint(0, 6) * rng.randint(1, 3) for _ in range(400)}
    words |= {"aaaa": 5, "aaaaa": 70, "": 3, "lonely-one": 8}
    found = spelling_variants.spelling_forms(spark.createDataFrame(list(words.items()), "word string, n long"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in found.collect()} == brute_force(words)
    assert any(root not in (form, word) for word, form, root, *_ in brute_force(words))


def test_words_are_runs_of_letters(spark, monkeypatch):
    texts = ["Straßen Straßen, ÉTÉS ÉTÉS été-étés", "ab1abcdłabcd ABCD", None, "", "x" * 200_000 + " " + "x" * 200_000, "onlyonce"]
    for at_once in (1, 500_000):
        monkeypatch.setattr(spelling_variants, "COUNTED_AT_ONCE", at_once)
        docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(2)
        found = {r.word: r.n for r in spelling_variants.count_runs(docs, shortest=4).collect()}
        # Only A-Z become lower-case letters.
        assert found == {"straßen": 2, "ÉtÉs": 2, "abcd": 3, "x" * 200_000: 2}


def test_no_words(spark):
    none = spark.createDataFrame([], "text string")
    assert spelling_variants.spelling_forms(spelling_variants.count_runs(none)).count() == 0
    missing = spark.createDataFrame([(None, 3)], "word string, n long")
    assert spelling_variants.spelling_forms(missing).count() == 0
