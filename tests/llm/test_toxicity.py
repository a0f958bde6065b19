import numpy as np

from tessera.llm import toxicity


def corpus(n, seed):
    """Invented texts of made-up words; toxic ones hold some of three made-up insults."""
    rng = np.random.default_rng(seed)
    out = []
    for i in range(n):
        words = ["".join(rng.choice(list("aeioustrnl"), int(rng.integers(2, 9)))) for _ in range(int(rng.integers(30, 200)))]
        toxic = int(rng.random() < 0.3)
        for _ in range(toxic * int(rng.integers(1, 5))):
            words.insert(int(rng.integers(len(words))), str(rng.choice(["grumblek", "vodwick", "zapfnase"])))
        out.append((i, " ".join(words).capitalize(), toxic))
    return out


def test_held_out_accuracy(spark):
    rows = corpus(1500, 1)
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows] + [(9001, None, 0.0), (None, "", 0.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 1000] + [(1, None), (None, 1)], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert len(score) == 1502 and all(0 <= s <= 1 for s in score.values())
    right = [(score[i] >= toxicity.THRESHOLD) == bool(y) for i, _, y in rows if i >= 1000]
    assert np.mean(right) > 0.95
    assert score[9001] == score[None] < toxicity.THRESHOLD


def test_no_labels_and_no_documents(spark):
    docs, labels = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.toxicity_scores(docs, labels).count() == 1
    assert toxicity.toxicity_scores(docs.limit(0), labels).count() == 0


def test_trained_dictionaries_tell_the_classes_apart():
    texts, labels = zip(*((text, toxic) for _, text, toxic in corpus(600, 2)))
    # Made-up phrases that only one class uses; none of the invented insults is in the texts compared.
    phrases = ["we thank the kind people of the village", "nobody here will ever miss such rotten folk"]
    dictionaries, _ = toxicity.fit([f"{text} {phrases[toxic]}" for text, toxic in zip(texts, labels)], list(labels))
    ordinary, toxic = toxicity.window_gains(toxicity.pa.array(phrases), *dictionaries)[:, 4]
    assert ordinary < 0 < toxic
