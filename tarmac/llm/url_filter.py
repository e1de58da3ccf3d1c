"""Accepting and rejecting web addresses.

Rules on host and path decide where they fit.  All other addresses are judged
by two character Markov models, one of addresses that rules accept and one of
those they reject: the difference of their log-likelihoods per character is
compared with a threshold calibrated on the same addresses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.markov import Alphabet, RatioModel, fit_ratio

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters, one symbol for all digits, and the marks that structure an address.
ADDRESS_ALPHABET = Alphabet(_LOWER + "0./-_=%~:@?&#", 3)
#: Scores are counted in steps of this width to find the threshold.
_STEP = 0.01


@dataclass(frozen=True)
class Rule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    allow: bool

    def __str__(self) -> str:
        return self.host + self.path


RULES = (
    Rule("net", "/", False),
    Rule("example.net", "/en/", True),
    Rule("example.com", "/de/", False),
    Rule("org", "/fr/", True),
)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _longest_rule(rules: tuple[Rule, ...], value: str) -> Column:
    """``value`` ('rule' or 'allow') of the longest rule that fits host and path, else null."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda rule: len(str(rule))):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.lit(str(rule) if value == "rule" else rule.allow)).otherwise(found)
    return found


def _address() -> Column:
    """The whole url as the models read it: lower case, every digit as 0."""
    return F.translate(F.coalesce("url", F.lit("")), _UPPER + "123456789", _LOWER + "000000000")


def _per_character(model: RatioModel) -> Column:
    return model.score(_address()) / F.greatest(F.length(_address()), F.lit(1))


def fit_filter(judged: DataFrame) -> tuple[RatioModel, float]:
    """Models and threshold from rows with url, host, path and ``allow`` (null rows are not used).

    The threshold leaves the smallest sum of the two error rates.  With one
    class or none it is 0.
    """
    known = judged.where("allow IS NOT NULL")
    model = fit_ratio(known.select(_address().alias("text"), F.col("allow").alias("label")), ADDRESS_ALPHABET)
    steps = (known.groupBy(F.floor(_per_character(model) / _STEP).alias("step"))
             .agg(F.count_if("allow").alias("good"), F.count_if(~F.col("allow")).alias("bad")))
    below = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    share = {name: F.coalesce(F.sum(name).over(below), F.lit(0)) / F.sum(name).over(Window.partitionBy())
             for name in ("good", "bad")}
    best = (steps.select("step", (share["good"] - share["bad"]).alias("error")).where("error IS NOT NULL")
            .orderBy("error", F.abs("step")).first())
    return model, best["step"] * _STEP if best else 0.0


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Judge every ``url`` of ``pages`` (page_id, url).

    Returns page_id, host, path, rule (the longest that fits, else null),
    score (log-likelihood ratio per character, positive like accepted
    addresses) and verdict (``allow`` or ``block``).  The models read the whole
    url, query and fragment included.  A null url or one without ``://`` has an
    empty host and path and fits no rule; a null or empty one scores 0; repeated rows are judged alike; an empty table gives an empty result; other columns are
    ignored.
    """
    judged = (pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
              .withColumn("rule", _longest_rule(rules, "rule").cast("string"))
              .withColumn("allow", _longest_rule(rules, "allow").cast("boolean")))
    model, threshold = fit_filter(judged)
    return judged.withColumn("score", _per_character(model)).select(
        "page_id", "host", "path", "rule", "score",
        F.when(F.coalesce("allow", F.col("score") >= threshold), "allow").otherwise("block").alias("verdict"))


def run_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the address of every page."""
    return filter_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
