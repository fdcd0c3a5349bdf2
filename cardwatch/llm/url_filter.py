"""URL filters: a given list of rules first, association rules mined from the urls it covers for the rest.

The mining finds combinations of url tokens that go with a verdict (FP-growth); rules below a
support or confidence are dropped. To match, each rule is listed under its rarest token only, a
url looks up its tokens in that index, and the surest rule whose tokens it all has decides.

Defined results: null urls and urls without ``://`` have an empty host and path; a url that no rule
fits gets the default verdict; repeated urls get equal verdicts.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERDICTS = ("allow", "block")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z as a-z."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host and path prefix, such as ``net/``) that fits, with its verdict.

    A rule fits its host and all subdomains. The list is a setting, sent with the query.
    """
    listed = F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(rule.partition("/")[0]).alias("host"),
                                F.lit("/" + rule.partition("/")[2]).alias("path"), F.lit(verdict).alias("verdict"))
                       for rule, verdict in sorted(rules.items(), key=lambda r: (-len(r[0]), r[0]))))
    fitting = F.filter(listed, lambda r: ((host == r["host"]) | F.endswith(host, F.concat(F.lit("."), r["host"])))
                       & F.startswith(path, r["path"]))
    return F.get(fitting, F.lit(0))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct host labels and path words of a url; digits don't matter."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host "), x))
    words = F.transform(F.split(F.regexp_replace(path, r"\d+", "0"), r"[^\p{L}\p{N}]+"), lambda x: F.concat(F.lit("path "), x))
    return F.filter(F.array_distinct(F.concat(labels, words)), lambda x: ~x.isin("host ", "path "))


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Association rules from ``tokens`` to ``verdict``: token (the rarest), antecedent, verdict, confidence, support."""
    said = F.concat(F.lit("verdict "), F.col("verdict"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(
        labelled.select(F.concat("tokens", F.array(said)).alias("items")))
    outcomes = [f"verdict {v}" for v in VERDICTS]
    rules = (model.associationRules.withColumn("outcome", F.element_at("consequent", 1))
             .filter(F.col("outcome").isin(outcomes) & ~F.arrays_overlap("antecedent", F.array(*map(F.lit, outcomes)))))
    frequency = model.freqItemsets.filter(F.size("items") == 1).select(F.element_at("items", 1).alias("token"), "freq")
    return (rules.select("*", F.explode("antecedent").alias("token")).join(frequency, "token")
            .groupBy("antecedent", "outcome", "confidence", "support")
            .agg(F.min(F.struct("freq", "token"))["token"].alias("token"))
            .select("token", "antecedent", F.substring("outcome", 9, 100).alias("verdict"), "confidence", "support"))


def judge_urls(pages: DataFrame, rules: dict[str, str], default: str = "allow", min_support: float = 0.005,
               min_confidence: float = 0.7, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Per row: id, host, path, ``rule`` of the list that decided (else null) and ``verdict``."""
    url = F.col(url_column)
    parsed = (pages.select(F.col(id_column), url.alias("url"), url_host(url).alias("host"), url_path(url).alias("path"))
              .withColumn("listed", longest_rule(F.col("host"), F.col("path"), rules)))
    tokens = url_tokens(F.col("host"), F.col("path"))
    covered = parsed.filter("listed is not null").select(tokens.alias("tokens"), F.col("listed.verdict").alias("verdict"))
    if covered.isEmpty():
        return parsed.select(id_column, "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    index = mine_rules(covered, min_support, min_confidence)
    open_urls = parsed.filter("listed is null and url is not null").select("url", tokens.alias("tokens")).distinct()
    learnt = (open_urls.select("url", "tokens", F.explode("tokens").alias("token")).join(index, "token")
              .filter(F.size(F.array_except("antecedent", "tokens")) == 0)
              .groupBy("url").agg(F.max(F.struct("confidence", "support", "verdict"))["verdict"].alias("learnt")))
    return parsed.join(learnt, "url", "left").select(
        id_column, "host", "path", F.col("listed.rule").alias("rule"),
        F.coalesce("listed.verdict", "learnt", F.lit(default)).alias("verdict"))
