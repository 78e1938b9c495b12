"""Vectors against brute force, and classifiers by their accuracy on held-out documents."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablekit.llm import near_vectors, quality, toxicity
from tablekit.llm.components import connected_components


def test_vectors_equal_brute_force(spark):
    random = np.random.default_rng(5)
    centres = random.standard_normal((40, 16))
    vectors = np.concatenate([centres, centres[:20] + 0.05 * random.standard_normal((20, 16)),
                              centres[0] + 0.04 * random.standard_normal((60, 16))])
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(200, rows[1][1], "x"), (201, None, "x"), (202, [0.0] * 16, "x"), (203, [float("nan")] * 16, "x"),
             (204, [None] * 16, "x"), (205, [], "x"), (206, [1.0, 2.0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, kept string")
    # Blocks of 20 rows, so that the large group is split.
    got = {r.vec_id: r for r in near_vectors.near_vectors(table, block_rows=20).collect()}
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows if i <= 200}
    near = {i: {j for j in usable if j != i and usable[i] @ usable[j] >= 0.95} for i in usable}
    assert {i: got[i].n_links for i in usable} == {i: len(n) for i, n in near.items()}
    component = {i: i for i in usable}
    for _ in range(10):
        component = {i: min([component[i], *(component[j] for j in near[i])]) for i in usable}
    assert {i: got[i].component_id for i in usable} == component
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(201, 207))
    assert near_vectors.near_vectors(table.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    links = links.unionByName(spark.createDataFrame([(100, 101), (7, 7), (None, 3)], "a long, b long"))
    got = dict(connected_components(links).collect())
    assert got == {**dict.fromkeys(range(1, 61), 1), 100: 100, 101: 100}


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up prose. Toxic documents hold an insult in one sentence; poor ones are shouted."""
    random, rows, labels = np.random.default_rng(9), [], []
    for i in range(700):
        toxic, good = int(i % 5 == 0), int(i % 3 > 0)
        sentences = [" ".join(f"w{x}" for x in random.zipf(1.3, 8) % 1000) for _ in range(8)]
        if toxic:
            sentences[int(random.integers(0, 8))] += " " + ("fool", "oaf")[i % 2]
        text = ". ".join(sentences)
        rows.append((i, text if good else text.upper() + "!!!", len(text)))
        labels.append((i, good, toxic))
    rows += [(1000, None, None), (1001, "", 0), (1002, "...", 3)]
    return (spark.createDataFrame(rows, "doc_id long, text string, n_chars long"),
            spark.createDataFrame([*labels, (1000, None, None)], "doc_id long, quality int, toxic int"))


def test_toxicity_on_held_out_documents(spark, labelled):
    docs, labels = labelled
    model = toxicity.fit(docs, labels, "toxic", F.col("doc_id") < 500)
    scored = docs.join(labels, "doc_id", "left").select("doc_id", "toxic", toxicity.score(F.col("text"), spark, model).alias("s"))
    rows = scored.select("doc_id", "toxic", "s.*").where("doc_id >= 500").collect()
    right = [(r.score >= 0.3) == bool(r.toxic) for r in rows]
    assert np.mean(right) > 0.95
    assert all("fool" in s.lower() or "oaf" in s.lower() for r in rows if r.toxic for s in r.sentences)
    assert all(r.score == 0 for r in rows if r.doc_id >= 1000)


def test_quality_on_held_out_documents(spark, labelled):
    docs, labels = labelled
    model = quality.fit(docs, labels, "quality", F.col("doc_id") < 500, ("n_chars",))
    rows = (docs.join(labels, "doc_id", "left").where("doc_id >= 500")
            .select("quality", quality.score(F.col("text"), [F.col("n_chars")], spark, model).alias("score")).collect())
    assert np.mean([(r.score >= 0.3) == bool(r.quality) for r in rows if r.quality is not None]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_pairwise_sums_equal_all_pairs():
    random = np.random.default_rng(4)
    weights = np.zeros((quality.WORD_FEATURES + 3, 1 + quality.FACTORS))
    weights[[5, 9, 11, -3, -2, -1]] = random.standard_normal((6, 1 + quality.FACTORS))
    value, dense = random.random(3), random.random((1, 3))
    got, _ = quality._machine(weights, 0.5, np.array([5, 9, 11]), value, np.array([0, 3]), dense)
    x, w = np.r_[value, dense[0]], weights[[5, 9, 11, -3, -2, -1]]
    pairs = sum(x[i] * x[j] * (w[i, 1:] @ w[j, 1:]) for i in range(6) for j in range(i))
    assert got[0] == pytest.approx(0.5 + x @ w[:, 0] + pairs)


def test_without_labels_documents_are_neither_toxic_nor_poor(spark, labelled):
    docs, labels = labelled
    few = docs.where("doc_id > 690")
    harmless = toxicity.fit(few, labels.limit(0), "toxic", F.lit(True))
    unknown = quality.fit(few, labels.limit(0), "quality", F.lit(True), ("n_chars",))
    rows = few.select(toxicity.score(F.col("text"), spark, harmless)["score"].alias("toxic"),
                      quality.score(F.col("text"), [F.col("n_chars")], spark, unknown).alias("good")).collect()
    assert len(rows) == 12 and all(r.toxic < 1e-12 and r.good == 0.5 for r in rows)


@pytest.mark.parametrize("train", [toxicity.train, quality.train])
def test_training_takes_little_memory_beside_the_texts(train):
    """Made-up prose of 20 MB; a task that trains shares its machine with others."""
    random = np.random.default_rng(2)
    words = np.array([f"word{i}" for i in range(5000)])
    texts = pa.array([" ".join(random.choice(words, 1000)) + "." for _ in range(2200)])
    sample = pa.table({"text": texts, "target": pa.array(np.arange(2200) % 2.0)})
    tracemalloc.start()
    try:
        train(sample, epochs=1)
        assert tracemalloc.get_traced_memory()[1] < 10 * texts.nbytes
    finally:
        tracemalloc.stop()


def test_frequent_features_are_counted_without_copies_of_all():
    random = np.random.default_rng(3)
    all_features = random.integers(0, 2 ** 64, 200_000, np.uint64)
    own = [np.unique(random.choice(all_features, 2000)) for _ in range(1000)] + [np.empty(0, np.uint64)]
    tracemalloc.start()
    try:
        known, documents = toxicity.frequent_features(own)
        assert tracemalloc.get_traced_memory()[1] < sum(x.nbytes for x in own)
    finally:
        tracemalloc.stop()
    values, counts = np.unique(np.concatenate(own), return_counts=True)
    often = counts >= toxicity.LEAST_DOCUMENTS
    assert np.array_equal(known, values[often]) and np.array_equal(documents, counts[often])


def test_pieces_of_a_sample_give_the_same_features(monkeypatch):
    texts = pa.array(["one two. three", None, "", "four! five six. seven", "...", "eight\nnine"] * 3)
    numbers = [np.arange(18.0)]
    whole = toxicity.split_sentences(texts), quality.features(texts, numbers)
    for module in (toxicity, quality):
        monkeypatch.setattr(module, "slices", lambda x: [(i, min(i + 4, len(x))) for i in range(0, len(x), 4)])
    pieces = toxicity.split_for_training(texts), quality.features_for_training(texts, numbers)
    for a, b in zip([*whole[0][:3], *whole[1]], [*pieces[0][:3], *pieces[1]]):
        np.testing.assert_array_equal(a, b)
