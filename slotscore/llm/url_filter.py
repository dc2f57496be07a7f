"""Judge page addresses by a rule list and by mined token combinations.

Rules fit a host with all its subdomains and a path prefix; the longest that
fits decides.  Other addresses are judged by association rules: FP-growth
finds token combinations that unwanted addresses share, those seldom found on
other labelled addresses become rules, and an address that holds such a
combination is blocked.  Mined rules
are matched through an inverted index: each rule is filed under one token,
addresses meet only the rules filed under their own tokens, and the rest of
the rule is checked there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotscore.llm.storage import stored

# (host, path prefix, verdict)
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
MIN_EXAMPLES = 20
MIN_CONFIDENCE = 0.8
UNWANTED = "unwanted page"


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?``, ``#`` or the
    end, A-Z lower-cased; empty without ``://`` or for null."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Text from the end of the host to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Distinct tokens of an address, marked by where they stand: labels of
    the host, segments of the path, names in the query."""
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)

    def marked(parts: Column, mark: str) -> Column:
        return F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.concat(F.lit(mark), p))

    names = F.transform(F.split(query, "&"), lambda p: F.substring_index(p, "=", 1))
    tokens = F.concat(
        marked(F.split(url_host(url), r"\."), "host:"),
        marked(F.split(url_path(url), "/"), "path:"),
        marked(names, "query:"),
    )
    return F.coalesce(F.array_distinct(tokens), F.array().cast("array<string>"))


def mine_rules(labelled: DataFrame, min_examples: int = MIN_EXAMPLES, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations that lead to unwanted pages: columns ``tokens`` and
    ``confidence``.  ``labelled`` has ``url`` and a boolean ``unwanted``; rows
    with a null in either are left out.  A combination must be found on
    ``min_examples`` of the unwanted rows, however many rows are labelled, and
    at least ``min_confidence`` of all rows that hold it must be unwanted."""
    marked = labelled.where(F.col("url").isNotNull() & F.col("unwanted").isNotNull())
    baskets = stored(marked.select(url_tokens(F.col("url")).alias("items"), "unwanted"), "url-tokens")
    unwanted = baskets.where("unwanted")
    # Half an example less keeps the product with the row count from rounding up.
    support = min(1.0, (min_examples - 0.5) / max(1, unwanted.count()))
    model = FPGrowth(itemsCol="items", minSupport=support).fit(unwanted)
    found = stored(model.freqItemsets.where(F.col("freq") >= min_examples), "url-combinations")

    # Rows that agree in all tokens that matter are counted as one.
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("_token"))
    tokens = baskets.select(F.monotonically_increasing_id().alias("_row"), F.explode("items").alias("_token"))
    held = tokens.join(single, "_token").groupBy("_row").agg(F.sort_array(F.collect_list("_token")).alias("_held"))
    kinds = held.groupBy("_held").agg(F.count(F.lit(1)).alias("_rows"))
    counted = _holding(kinds, found.withColumnRenamed("items", "tokens")).groupBy("tokens", "freq").agg(F.sum("_rows").alias("_all"))
    return counted.select("tokens", (F.col("freq") / F.col("_all")).alias("confidence")).where(F.col("confidence") >= min_confidence)


def _holding(rows: DataFrame, combinations: DataFrame) -> DataFrame:
    """Pairs of a row and a combination whose ``tokens`` are all in ``_held``.

    FP-growth lists a combination's rarest token first; filed under it, a
    combination meets the fewest rows."""
    index = combinations.withColumn("_filed", F.col("tokens")[0])
    met = rows.withColumn("_filed", F.explode("_held")).join(index, "_filed")
    return met.where(F.size(F.array_except("tokens", "_held")) == 0)


def match_rules(addresses: DataFrame, mined: DataFrame) -> DataFrame:
    """Distinct ``url`` values that hold all tokens of some mined rule."""
    held = addresses.select("url", url_tokens(F.col("url")).alias("_held"))
    return _holding(held, mined).select("url").distinct()


def judge_urls(
    pages: DataFrame,
    labelled: DataFrame,
    rules: Sequence[tuple[str, str, str]] = RULES,
    min_examples: int = MIN_EXAMPLES,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """A verdict for every row of ``pages`` (``page_id``, ``url``).

    Returns page_id, host, path, rule (host and path of the deciding list
    rule, or null), verdict ('allow' or 'block').  ``rules`` is a short list
    kept by hand.  An address without host, or a null one, fits no rule and is
    allowed, as is any address when nothing is labelled.
    """
    host, path = F.col("host"), F.col("path")
    rule = verdict = None
    for rule_host, prefix, decision in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(prefix)
        rule = (F if rule is None else rule).when(fits, F.lit(rule_host + prefix))
        verdict = (F if verdict is None else verdict).when(fits, F.lit(decision))
    rule = F.lit(None).cast("string") if rule is None else rule
    verdict = F.lit(None).cast("string") if verdict is None else verdict

    bad = match_rules(pages, mine_rules(labelled, min_examples, min_confidence))
    parsed = pages.select(
        "page_id", F.col("url").alias("_url"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
    )
    mined = F.when(F.col("url").isNotNull(), "block").otherwise("allow")
    return parsed.join(bad, F.col("_url") == F.col("url"), "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, mined).alias("verdict")
    )
