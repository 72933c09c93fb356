"""The whole pipeline over made-up documents and over none."""

import random

import corpus_pipeline


def test_pipeline(spark, save):
    rng = random.Random(2)
    story = lambda: "\n".join(" ".join(rng.choices([f"v{i}" for i in range(900)], k=12)) + "." for _ in range(9))
    texts = [story() for _ in range(80)]
    exam = " ".join(rng.choices([f"q{i}" for i in range(90)], k=20))
    texts += [texts[0], texts[1] + " end", "too short", None, f"{story()} {exam}", "\n".join(["CHEAP!! PILLS!!"] * 60)]
    folder = save(
        [(i, t, f"s{i % 3}") for i, t in enumerate(texts)], benchmark=([(1, exam)], "item_id long, text string")
    )
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
    ids = {r.doc_id for r in result.collect()}
    assert not ids & {80, 82, 83, 84, 85} and len(ids) > 60


def test_pipeline_without_documents(spark, save):
    folder = save([], benchmark=([], "item_id long, text string"))
    assert corpus_pipeline.run(spark, folder).count() == 0
