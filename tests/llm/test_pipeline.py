"""The corpus pipeline on documents whose fate is known. All texts are made up for the test."""

import random
from collections import Counter

import corpus_pipeline


def test_only_clean_and_different_documents_become_tokens(spark, tmp_path):
    rng = random.Random(5)
    words = [a + b + c for a in ("ba", "ke", "lo", "mi", "su") for b in ("r", "n", "t", "v") for c in ("an", "el", "ik", "or", "ud")]

    def prose(more=()):
        picked = [rng.choice(words) for _ in range(120)]
        for word in more:
            picked[rng.randrange(120)] = word
        return " ".join(w + "." * (k % 12 == 11) for k, w in enumerate(picked))

    clean = {k: prose() for k in range(150)}
    toxic = {k: prose(["scumgrub", "vilefool", "scumgrub"]) for k in range(150, 220)}
    copies = {300: clean[3], 301: clean[3].replace(" ", "  "), 302: clean[4] + " lonan"}
    odd = {400: None, 401: ""}
    docs = [(k, text, "en", "web", None) for k, text in (clean | toxic | copies | odd).items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, 1, int(k >= 150)) for k in range(210)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    got = Counter(r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect())
    assert max(got.values()) == 1
    assert not set(got) & set(toxic)
    assert set(got) >= set(clean) - {3, 4}
    assert len(set(got) & {3, 300, 301}) == 1 and len(set(got) & {4, 302}) == 1
