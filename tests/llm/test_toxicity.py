"""Toxicity scores: held-out accuracy on made-up texts, and odd rows."""

from __future__ import annotations

import random
import zlib

from pyspark.sql import functions as F

from docsnap.llm.toxicity import LabelModel, toxicity_scores

# Made-up words that stand for insults which no lexicon holds.
INSULTS = ["grumzak", "snivvler", "plonkard", "dretchig"]


def made_up_texts(n, seed=3):
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randrange(2, 9))) for _ in range(800)]
    for doc_id in range(n):
        toxic = int(rng.random() < 0.2)
        text = rng.choices(words, k=rng.randrange(20, 200))
        for _ in range(toxic * rng.randrange(2, 5)):
            text.insert(rng.randrange(len(text)), rng.choice(INSULTS))
        yield doc_id, " ".join(text), toxic


def test_finds_held_out_toxic_texts(spark):
    texts = list(made_up_texts(1500))
    odd = [(9001, None), (9002, ""), (None, "you plonkard snivvler"), (9003, texts[0][1]), (9003, texts[0][1]), (9004, "an idiot " * 20_000)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in texts] + odd, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, x) for i, _, x in texts] + [(5, None), (None, 1), (77_777, 1)], "doc_id bigint, toxic int")
    rows = toxicity_scores(docs, labels).collect()
    assert len(rows) == len(texts) + len(odd)
    scores = {r.doc_id: r for r in rows}
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    held = [(scores[i].predicted, toxic) for i, _, toxic in texts if scores[i].held_out]
    assert sum(p == t for p, t in held) / len(held) > 0.97
    assert sum(p for p, t in held if t) / sum(t for _, t in held) > 0.9
    assert scores[None].predicted == 1 and scores[9001].predicted == scores[9002].predicted == 0


def test_held_out_labels_are_never_used(spark):
    texts = list(made_up_texts(300))
    docs = spark.createDataFrame([(i, t) for i, t, _ in texts], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, x) for i, _, x in texts], "doc_id bigint, toxic int")
    turned = labels.withColumn("toxic", F.when(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, 1 - F.col("toxic")).otherwise(F.col("toxic")))
    both = [{r.doc_id: round(r.score, 6) for r in toxicity_scores(docs, known).collect()} for known in (labels, turned)]
    assert both[0] == both[1]


def test_without_labels_the_lexicon_votes_and_no_rows_give_none(spark):
    rng = random.Random(2)
    insult = lambda: " ".join(rng.sample(["stupid", "idiot", "scum", "loser", "moron"], 2))
    docs = spark.createDataFrame([(i, f"what a {insult()}" if i < 30 else "a fine day") for i in range(300)], "doc_id bigint, text string")
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert {r.doc_id for r in toxicity_scores(docs, none).where("predicted = 1").collect()} == set(range(30))
    assert toxicity_scores(docs.limit(0), none).count() == 0


def test_label_model_finds_accuracies_and_repeats(spark):
    rng = random.Random(5)
    rates = {"good": (0.7, 0.01), "fair": (0.5, 0.02), "weak": (0.3, 0.03)}
    rows = []
    for _ in range(20_000):
        clean = rng.random() >= 0.2
        signs = [name for name, pair in rates.items() if rng.random() < pair[clean]]
        rows.append((signs + ["copy"] * ("good" in signs), 1))
    patterns = spark.createDataFrame(rows, "signs array<string>, n int").groupBy("signs").agg(F.sum("n").alias("n"))
    model = LabelModel({name: (0.3, 0.05) for name in [*rates, "copy"]}).fit(patterns)
    found = dict(zip(model.names, zip(model.toxic, model.clean, model.counts, strict=True), strict=True))
    assert found["good"][0] > found["fair"][0] > found["weak"][0] > 0.2
    assert max(found[name][1] for name in ("good", "fair", "weak")) < 0.05
    assert [found[name][2] for name in ("good", "fair", "weak", "copy")] == [True, True, True, False]
