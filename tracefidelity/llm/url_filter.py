"""Judge web addresses by given host and path rules, and by rules mined from what those say.

Addresses that a given rule fits serve as labels.  Frequent-pattern mining finds combinations
of address tokens that go with one verdict; those with enough support and confidence judge the
other addresses.  The mined rules are indexed by their rarest token, so an address is compared
only with rules that it shares that token with.
"""

from __future__ import annotations

from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracefidelity.session import TableStore

#: Verdict, then host and path; the longest fitting rule wins.
SITE_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
DEFAULT_VERDICT = "allow"
_LABEL = "verdict="


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty if it is null or has no `://`."""
    rest = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(url, rest, 1), upper, upper.lower())
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, rest, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """struct(rule, verdict) of the longest rule for the host or a parent domain whose path fits."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """The different labels of the host and parts of the path, told apart by a prefix."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    parts = F.transform(F.split(path, r"[/.\-_]+"), lambda x: F.concat(F.lit("path:"), x))
    return F.array_except(F.concat(labels, parts), F.array(F.lit("host:"), F.lit("path:")))


def mine_rules(labelled: DataFrame, support: float, confidence: float, basket_tokens: int, store: TableStore) -> DataFrame:
    """Token combinations that predict a verdict.

    `labelled` has (tokens, verdict), one row per address.  A combination must occur in
    `support` of the rows and agree with its verdict in `confidence` of its own.  An address with
    more than `basket_tokens` frequent tokens is mined in parts of so many, by frequency: each
    token is looked at, and the combinations of a long address stay bounded.
    Returns index_token, tokens, verdict, confidence, support.
    """
    rows = store.save(labelled.withColumn("row", F.monotonically_increasing_id()), "labelled")
    n_rows = rows.count()
    least = ceil(n_rows * support)
    tokens = rows.select("row", "verdict", F.explode("tokens").alias("token"))
    frequent = store.save(tokens.groupBy("token").agg(F.count("*").alias("n")).where(F.col("n") >= least), "frequent")
    first = Window.partitionBy("row").orderBy(F.desc("n"), "token")
    part = F.floor((F.row_number().over(first) - 1) / basket_tokens)
    label = F.concat(F.lit(_LABEL), F.first("verdict"))
    baskets = tokens.join(frequent, "token").withColumn("part", part).groupBy("row", "part")
    baskets = store.save(baskets.agg(F.concat(F.collect_list("token"), F.array(label)).alias("items")).select("items"), "baskets")
    # Support counts rows, whereas the miner takes a share of baskets; half a row less keeps rounding from adding one.
    n_baskets = max(1, baskets.count())
    share = max(0.0, (least - 0.5) / n_baskets)
    # The shortest combinations come to nothing without rows, so an empty table is no special case.
    model = FPGrowth(itemsCol="items", minSupport=share, minConfidence=confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0].startswith(_LABEL)).select(
        F.array_sort("antecedent").alias("tokens"),
        F.substring_index(F.col("consequent")[0], "=", -1).alias("verdict"),
        "confidence",
        (F.col("support") * n_baskets / max(1, n_rows)).alias("support"),
    )
    by_token = rules.withColumn("token", F.explode("tokens")).join(frequent, "token")
    index = by_token.groupBy("tokens", "verdict", "confidence", "support").agg(F.min_by("token", F.struct("n", "token")).alias("index_token"))
    return store.save(index, "rules")


def judge_urls(
    pages: DataFrame,
    rules: tuple[tuple[str, str], ...] = SITE_RULES,
    support: float = 0.01,
    confidence: float = 0.8,
    basket_tokens: int = 12,
) -> DataFrame:
    """A verdict for the address of each row of `pages` (page_id, url; other columns are ignored).

    Returns page_id, host, path, rule (the given rule that fits, or null), verdict, and for a
    verdict from a mined rule its mined_tokens and confidence.  An address that no rule fits is
    allowed.  Repeated addresses are judged once and alike.
    """
    store = TableStore(pages.sparkSession, name="url-filter")
    host, path = split_url(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    split = store.save(split.withColumn("given", fitting_rule(F.col("host"), F.col("path"), rules)), "split")
    urls = split.groupBy("host", "path").agg(F.first("given").alias("given"))
    urls = store.save(urls.withColumn("tokens", url_tokens(F.col("host"), F.col("path"))), "urls")
    labelled = urls.where("given is not null").select("tokens", F.col("given.verdict").alias("verdict"))
    mined = mine_rules(labelled, support, confidence, basket_tokens, store)

    u = urls.where("given is null").select("host", "path", "tokens", F.explode("tokens").alias("index_token")).alias("u")
    fits = F.size(F.array_except("m.tokens", "u.tokens")) == 0
    best = F.struct("m.confidence", "m.support", F.size("m.tokens").alias("n"), "m.tokens", "m.verdict")
    judged = u.join(mined.alias("m"), "index_token").where(fits).groupBy("host", "path").agg(F.max(best).alias("mined"))
    return split.join(judged, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        F.col("given.rule").alias("rule"),
        F.coalesce("given.verdict", "mined.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"),
        F.col("mined.tokens").alias("mined_tokens"),
        F.col("mined.confidence").alias("confidence"),
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages a crawl should keep, by address."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
