"""Spelling variants and collocations against plain versions. All texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cardwatch.llm import phrases, spelling


def plain_variants(texts, shortest, least, ratio):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in counts.items() if len(w) >= shortest and c >= least}

    def near(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))

    partners = {w: [v for v in n if near(w, v)] for w in n}
    form = {}
    for w, found in partners.items():
        best = min(found, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, n[w], len(partners[w]), form[w], n.get(form[w]), root(w)) for w in n}


@pytest.mark.parametrize("block", [4096, 40])
def test_variants_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    monkeypatch.setattr(spelling, "BUCKET", 64)
    draw = random.Random(3)
    words = ["".join(draw.choices("abÀé", k=draw.randint(2, 6))) for _ in range(300)] + ["longer" * 40, "longer" * 40 + "x", "Longer" * 39 + "longed"]
    texts = ["", None, "1 2 ,", *(" ".join(w + draw.choice(["", ".", "ß", "Ā"]) for w in draw.choices(words, [4.0 ** (-k % 9) for k in range(len(words))], k=90))
                                  for _ in range(150))]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, word string").repartition(6)
    got = spelling.spelling_variants(docs, shortest=3, least=2, ratio=3)
    want = plain_variants(texts, 3, 2, 3)
    assert {(r.word, r.n, r.n_near, r.form, r.form_n, r.root) for r in got.collect()} == want and got.count() == len(want)
    assert any(form and root != form for _, _, _, form, _, root in want)
    assert spelling.spelling_variants(docs.filter("false")).count() == 0


def plain_collocations(docs, least, top):
    f, n = Counter(), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[k:k + size]) for size in range(1, 5) for k in range(len(words) - size + 1))
    found = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    rows = []
    for (lang, *words), a in found.items():
        inside = any(lang == other[0] and 100 * b >= 80 * a and any(list(other[k:k + len(words)]) == words for k in range(1, len(other)))
                     for other, b in found.items() if len(other) > len(words) + 1)
        if not inside:
            cut = min((2_000_000 * a // (f[lang, *words[:k]] + f[lang, *words[k:]]), k) for k in range(1, len(words)))
            rows.append((lang, " ".join(words), a, f[lang, *words[:cut[1]]], f[lang, *words[cut[1]:]], n[lang], cut[0]))
    out = []
    for lang in {r[0] for r in rows}:
        best = sorted((r for r in rows if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))[:top]
        out += [(r[0], k, *r[1:]) for k, r in enumerate(best, 1)]
    return sorted(out)


def test_colliding_fingerprints_keep_phrases_apart(monkeypatch):
    plain = phrases.Pieces.fingerprints
    monkeypatch.setattr(phrases.Pieces, "fingerprints", lambda self, size: plain(self, size) >> np.uint64(63))
    data = np.frombuffer(b"a b a c b a b, a c a b", np.uint8)
    pieces = phrases.read_pieces(np.array([0, len(data)]), data, np.array([0]), np.array([5], np.uint64))
    got = phrases._phrases(pieces, pa.array(["en"]), np.full(1 << 21, np.uint64(2**64 - 1))).to_pylist()
    want = Counter(" ".join(words[k:k + size]) for words in (["a", "b", "a", "c", "b", "a", "b"], ["a", "c", "a", "b"])
                   for size in (2, 3, 4) for k in range(len(words) - size + 1))
    assert {r["phrase"]: r["n"] for r in got} == want and len(got) == len(want)


def test_collocations_equal_plain_counts(spark):
    draw = random.Random(5)
    words = ["the", "The", "of", "New", "york", "city", "é", "É", "a b", "x1", "-", "日本"]
    docs = [(None, "en"), ("", None), (" .,\n", "en"), ("one two three four five. " * 9, "fr"), ("new york " * 50, None)]
    for k in range(200):
        some = draw.choices(words, range(1, 13), k=draw.randint(1, 40))
        docs.append(("".join(w + draw.choice([" ", " ", " ", "\t ", ". ", "\x0b", "?!"]) for w in some), draw.choice(["en", "en", "de", None])))
    table = spark.createDataFrame([(k, *d, 1) for k, d in enumerate(docs)], "doc_id long, text string, lang string, n int").repartition(5)
    got = phrases.collocations(table, least=5, top=40)
    assert sorted(tuple(r) for r in got.collect()) == plain_collocations(docs, 5, 40)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert phrases.collocations(table.filter("false")).count() == 0
