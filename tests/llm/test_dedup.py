"""Exact and near duplicates against brute force, on small tables with odd rows."""

import random
import re

from cardwatch.llm.exact_dedup import drop_equal_texts, equal_texts
from cardwatch.llm.ngram_join import keep_one_of_similar, similar_texts

SCHEMA = "doc_id long, text string, copies int, id string, run int"  # the last three clash with names inside


def documents(spark, texts):
    return spark.createDataFrame([(k, t, None, None, None) for k, t in enumerate(texts)], SCHEMA).repartition(5)


ODD = ["a b", "ab", " a\tb ", None, "", "\n \r", "a\xa0b", "x" * 100_000, "x" * 99_999 + " x", "A b"]


def test_equal_texts_match_brute_force(spark):
    texts = ODD + ["copy of a text"] * 40 + [f"text {k % 7}" + " " * (k % 3) for k in range(60)]
    got = {r.doc_id: r for r in equal_texts(documents(spark, texts), fan_in=2).collect()}
    groups = {}
    for k, t in enumerate(texts):
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", t or ""), []).append(k)
    assert len(got) == len(texts)
    for members in groups.values():
        keep = min(members, key=lambda k: (-len(texts[k] or ""), k))
        for k in members:
            assert (got[k].keep_id, got[k].group_size, got[k].kept) == (keep, len(members), k == keep)


def test_dedup_keeps_columns_and_takes_empty_tables(spark):
    docs = documents(spark, ODD)
    assert drop_equal_texts(docs).columns == docs.columns and drop_equal_texts(docs).count() == 5
    none = docs.filter("false")
    assert equal_texts(none).count() == drop_equal_texts(none).count() == 0
    assert similar_texts(none).count() == keep_one_of_similar(none).count() == 0


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))}


def test_similar_texts_match_brute_force(spark):
    draw = random.Random(4)
    texts = list(ODD)
    for _ in range(12):
        base = [f"w{draw.randrange(500)}" for _ in range(draw.choice([3, 20, 150]))]
        for _ in range(draw.choice([1, 5, 60])):
            copy = list(base)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = f"n{draw.randrange(10**6)}"
            texts.append(" ".join(copy))
    sets = [shingles(t) for t in texts]
    links, root = [0] * len(texts), list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common >= 0.8 * (len(sets[a]) + len(sets[b]) - common):
                links[a] += 1
                links[b] += 1
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    got = {r.doc_id: (r.class_id, r.n_links) for r in similar_texts(documents(spark, texts)).collect()}
    assert got == {k: (root[k], links[k]) for k in range(len(texts))}
    assert keep_one_of_similar(documents(spark, texts)).count() == len(set(root))
