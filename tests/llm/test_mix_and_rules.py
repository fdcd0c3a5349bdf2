"""Source mixing and URL filters on small tables."""

import pytest

from cardwatch.llm.queries import URL_RULES, cycling_weights
from cardwatch.llm.source_mix import mix_sources, repeat_to_mix
from cardwatch.llm.url_filter import judge_urls


def shared_out(sizes, weights, most):
    """Targets by sharing out again and again what capped sources can't take."""
    target, left, open_sources = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), {s for s in sizes if sizes[s]}
    while left > 1e-6 and open_sources:
        total = sum(weights[s] for s in open_sources)
        for s in open_sources:
            target[s] += left * weights[s] / total
        left = sum(max(0.0, target[s] - most * sizes[s]) for s in open_sources)
        for s in list(open_sources):
            if target[s] >= most * sizes[s]:
                target[s] = most * sizes[s]
                open_sources.remove(s)
    return target


def test_mix_meets_targets(spark):
    rows = [(k, "word " * (k % 50), s) for k, s in enumerate(["big"] * 600 + ["mid"] * 90 + ["tiny"] * 9 + [None] * 30)]
    rows += [(1000, None, "empty"), (1001, "w " * 20_000, "long"), (1002, "a\x0bb  c", "mid")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("hash", cycling_weights_column())
    got = mix_sources(docs, cycling_weights(docs)).toPandas().merge(docs.select("doc_id", "source").toPandas(), on="doc_id")
    got["source"] = got["source"].fillna("~")
    sizes = got.groupby("source")["size"].sum().to_dict()
    want = shared_out(sizes, {s: k % 3 + 1 for k, s in enumerate(sorted(sizes))}, 3)
    assert len(got) == len(rows) and (got["taken"] <= 3 * got["size"]).all()
    for source, part in got.groupby("source"):
        assert part["target"].iloc[0] == pytest.approx(want[source])
        assert abs(part["taken"].sum() - want[source]) <= 2
    again = mix_sources(docs.repartition(7), cycling_weights(docs)).toPandas().set_index("doc_id")["taken"]
    assert again.sort_index().equals(got.set_index("doc_id")["taken"].sort_index())
    repeated = repeat_to_mix(docs.withColumn("copies", docs["doc_id"]), cycling_weights(docs))
    assert repeated.columns == ["doc_id", "text", "source", "hash", "copies"] and repeated.filter("source = 'tiny'").count() > 9
    assert mix_sources(docs.filter("false"), cycling_weights(docs)).count() == 0


def cycling_weights_column():
    """A column whose name clashes with one that the mix uses inside."""
    from pyspark.sql import functions as F
    return F.lit("clash")


def test_listed_and_mined_url_rules(spark):
    cases = {"http://A.Example.org/es/1": ("a.example.org", "/es/1", "example.org/es/", "block"),
             "https://org/x?y#z": ("org", "/x", "org/", "allow"), "http://borg/x": ("borg", "/x", None, "allow"),
             "x://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
             "x://plain.info": ("plain.info", "", None, "allow"), "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"),
             "a://b.com/de/": ("b.com", "/de/", "com/de/", "block"), "a://b.net/de/7": ("b.net", "/de/7", None, "block")}
    urls = list(cases) + [f"http://s{k}.com/de/{k}" for k in range(50)] + [f"http://s{k}.org/it/{k}" for k in range(50)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumnRenamed("nothing", "host")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, URL_RULES).collect()}
    assert len(got) == len(urls) and [got[k] for k in range(len(cases))] == list(cases.values())
    assert judge_urls(pages.filter("false"), URL_RULES).count() == 0
