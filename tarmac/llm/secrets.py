"""Credentials in texts: known forms, and strings that look random.

Three patterns find assigned values, access keys and long hexadecimal strings.
Other long strings are compared by two character Markov models, one of random
strings and one of ordinary words, paths and identifiers; where the log-likelihood
ratio outweighs how rare secrets are, the string is reported too.  Everything
is a column expression over one row; no text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.identifier_words import IDENTIFIER_WORDS
from tarmac.llm.markov import Alphabet, RatioModel, fit_ratio

TOKEN_ALPHABET = Alphabet("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-", 2)
#: How many documents' worth of words all documents together weigh at most, and random strings made for the other model.
WEIGHED_DOCUMENTS, RANDOM_STRINGS = 500, 1_000
#: Paths and identifiers made for the model of ordinary strings, and lines drawn with each of some marks.
JOINED_STRINGS, DRAWN_LINES = 20_000, 50
#: The ratio a string must exceed: one secret is expected among so many long strings, as a logarithm.
MIN_RATIO = 14.0
MASK = "[SECRET]"


@dataclass(frozen=True)
class Kind:
    """A pattern whose leftmost non-overlapping matches count where ``holds`` is true."""

    name: str
    pattern: str
    holds: Callable[[Column], Column]


_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
BASE_KINDS = (
    Kind("assign", _ASSIGNMENT + r"[A-Za-z0-9+/_.=-]+",
         lambda found: F.length(F.regexp_extract(found, _ASSIGNMENT + "(.*)", 1)) >= 8),
    Kind("access", "AKIA[A-Z0-9]+", lambda found: F.length(found) >= 16),
    Kind("hex", "[0-9a-f]{32,}", lambda found: F.lit(True)),
)
#: Lengths that are added up one after another.
_SUMMED_TOGETHER = 256
_LONG_STRING = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+"
#: Whole strings too short to be reported or of letters only, with the word that follows after a space.
_ORDINARY_STRING = ("(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{3,15}|[A-Za-z]{16,})(?![A-Za-z0-9+/_-])"
                    "(?: [A-Za-z]{3,}(?![A-Za-z0-9+/_-]))?")


def random_kind(model: RatioModel) -> Kind:
    """Long strings that the random model explains far better."""
    return Kind("random", _LONG_STRING, lambda found: model.score(found) >= MIN_RATIO)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _totals_before(lengths: Column) -> Column:
    """The sum of all elements before each one.

    Appending copies an array, so the sums are made in groups: the time grows
    with the number of elements, not with its square.
    """
    def running(values: Column, start: Column) -> Column:
        def step(state: Column, value: Column) -> Column:
            return F.struct((state["at"] + value).alias("at"), F.array_append(state["found"], state["at"]).alias("found"))

        return F.aggregate(values, F.struct(start.alias("at"), F.expr("CAST(array() AS array<int>)").alias("found")), step,
                           lambda state: state["found"])

    groups = F.transform(F.sequence(F.lit(0), F.floor(F.size(lengths) / _SUMMED_TOGETHER).cast("int")),
                         lambda group: F.slice(lengths, group * _SUMMED_TOGETHER + 1, F.lit(_SUMMED_TOGETHER)))
    total = lambda values: F.aggregate(values, F.lit(0), lambda sum_, value: sum_ + value)
    return _bound(groups, lambda groups: F.flatten(F.zip_with(groups, running(F.transform(groups, total), F.lit(0)), running)))


def _spans(text: Column, kind: Kind, order: int) -> Column:
    """Matches of one kind as (start, order, end) in code points, end exclusive.

    The text is split at the matches, and the lengths of both are added up.
    """
    def span(match: Column, start: Column) -> Column:
        return F.when(kind.holds(match), F.struct(start.alias("start"), F.lit(order).alias("order"), (start + F.length(match)).alias("end")))

    def all_spans(matches: Column) -> Column:
        before = F.transform(F.split(text, kind.pattern, -1), F.length)
        lengths = F.flatten(F.zip_with(before, F.transform(matches, F.length), lambda gap, match: F.array(gap, F.coalesce(match, F.lit(0)))))
        # Gaps and matches take turns: a match follows every gap but the last.
        starts = F.filter(_bound(lengths, _totals_before), lambda _, i: i % 2 == 1)
        return F.filter(F.zip_with(matches, F.slice(starts, F.lit(1), F.size(matches)), span), lambda found: found.isNotNull())

    none = F.expr("CAST(array() AS array<struct<start: int, order: int, end: int>>)")
    return F.when(text.rlike(kind.pattern), _bound(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), all_spans)).otherwise(none)


def joined_strings(spark: SparkSession) -> DataFrame:
    """Made-up paths and identifiers (text): four common words each, joined in every usual way, some with a number."""
    words = F.array(*map(F.lit, IDENTIFIER_WORDS))
    parts = F.array(*(F.get(words, F.pmod(F.xxhash64("id", F.lit(place)), F.lit(len(IDENTIFIER_WORDS))).cast("int"))
                      for place in range(4)))
    number = F.substring(F.abs(F.xxhash64("id")).cast("string"), F.lit(1), (F.col("id") / 10 % 4 + 1).cast("int"))
    path, hyphens, snake = (F.array_join(parts, mark) for mark in "/-_")
    pascal = F.array_join(F.transform(parts, lambda word: F.concat(F.upper(F.substring(word, 1, 1)), F.substring(word, 2, 99))), "")
    camel = F.concat(F.lower(F.substring(pascal, 1, 1)), F.substring(pascal, 2, 999))
    forms = F.array(path, F.concat(F.lit("/"), path), F.concat_ws("/", path, number), hyphens, F.concat_ws("-", hyphens, number),
                    snake, F.upper(snake), camel, pascal, F.concat(pascal, number))
    return spark.range(JOINED_STRINGS).select(F.get(forms, (F.col("id") % 10).cast("int")).alias("text"))


def labelled_strings(documents: DataFrame) -> DataFrame:
    """Strings (text, label, weight) to learn from: random ones, true, and ordinary ones, false.

    Random strings are digests written in three alphabets.  Ordinary strings
    are numbers, drawn lines, paths and identifiers of common words, and the
    whole strings of all documents, without the matches of the known kinds and
    joined with the next word where only a space lies between.  Each different
    string is one row, weighed by how often it occurs.  All documents together
    weigh no more than ``WEIGHED_DOCUMENTS`` average ones, so the made paths and
    identifiers keep their share however many documents there are, and
    documents without any do not make those of later texts look random.
    """
    digest = F.sha2(F.col("id").cast("string"), 256)
    encoded = F.translate(F.base64(F.unhex(digest)), "=", "")
    ids = documents.sparkSession.range(RANDOM_STRINGS)
    random = ids.select(F.explode(F.array(
        F.substring(digest, 1, 40), encoded, F.translate(F.upper(encoded), "+/", ""))).alias("text"), F.lit(True).alias("label"))
    numbers = ids.select(F.abs(F.xxhash64("id")).cast("string").alias("text"), F.lit(False).alias("label"))
    lines = ids.where(F.col("id") < DRAWN_LINES).select(F.explode(F.array(
        *(F.lit(mark * (40 // len(mark))) for mark in ("-", "_", "/", "+", "+----")))).alias("text"))
    made = lines.unionByName(joined_strings(documents.sparkSession)).withColumn("label", F.lit(False))
    rest = F.col("text")
    for kind in BASE_KINDS:
        rest = F.regexp_replace(rest, kind.pattern, " ")
    # A power of two: sums of such weights are exact, in whatever order tasks add them.
    weight = 0.5 ** max(0, math.ceil(math.log2(max(documents.count(), 1) / WEIGHED_DOCUMENTS)))
    words = (documents.where("text IS NOT NULL")
             .select(F.explode(F.regexp_extract_all(rest, F.lit(_ORDINARY_STRING), F.lit(0))).alias("text"))
             .groupBy("text").agg((F.count(F.lit(1)) * weight).alias("weight")))
    return random.unionByName(numbers).unionByName(made).withColumn("weight", F.lit(1.0)).unionByName(
        words.select(F.translate("text", " ", "_").alias("text"), F.lit(False).alias("label"), "weight"))


def fit_random_strings(documents: DataFrame) -> RatioModel:
    """The model that tells random strings from the ordinary words of ``documents``."""
    return fit_ratio(labelled_strings(documents), TOKEN_ALPHABET)


def _replaced(text: Column, kind: Kind, by: Callable[[Column], Column]) -> Column:
    """``text`` with every match of one kind replaced."""
    def join(before: Column, found: Column) -> Column:
        return F.concat(before, F.when(found.isNull(), "").when(kind.holds(found), by(found)).otherwise(found))

    parts = F.zip_with(F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), join)
    return F.when(text.rlike(kind.pattern), F.array_join(parts, "")).otherwise(text)


def find_secrets(documents: DataFrame) -> DataFrame:
    """Add ``base`` and ``extra`` to every row: spans of the known kinds, and of random strings in the rest of the text.

    ``documents`` needs doc_id and text; its row is returned in ``row``.
    Spans are (start, order, end), sorted, with ``order`` the position of their
    kind.  A null or empty text has none; long texts are searched whole; repeated rows are
    searched alike; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))
    found = documents.select(F.struct("*").alias("row")).withColumn("rest", text).withColumn(
        "base", F.array_sort(F.concat(*(_spans(text, kind, order) for order, kind in enumerate(BASE_KINDS)))))
    for kind in BASE_KINDS:
        found = found.withColumn("rest", _replaced(F.col("rest"), kind, lambda match: F.repeat(F.lit(" "), F.length(match))))
    return found.withColumn("extra", _spans(F.col("rest"), random_kind(fit_random_strings(documents)), len(BASE_KINDS))).drop("rest")


def _listed(spans: Column) -> Column:
    names = F.array(*(F.lit(kind.name) for kind in BASE_KINDS), F.lit("random"))
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", F.get(names, span["order"]), span["start"].cast("string"), span["end"].cast("string"))), ",")


def secret_report(documents: DataFrame) -> DataFrame:
    """Per document the number of matches of each known kind and where all secrets are.

    ``spans`` lists kind:start:end by start, joined by commas; ``base_sha256``
    is the digest of that list without the random strings.
    """
    def count(order: int) -> Column:
        return F.size(F.filter("base", lambda span: span["order"] == order)).cast("bigint")

    counts = [count(order).alias(f"n_{kind.name}") for order, kind in enumerate(BASE_KINDS)]
    return find_secrets(documents.select("doc_id", "text")).select(
        "row.doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat("base", "extra"))).alias("spans"))


def mask_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``MASK``; no row is dropped.

    Null and empty texts stay as they are; long texts are searched whole;
    repeated rows are masked alike; an empty table gives an empty result; all
    other columns, whatever their names, are returned unchanged.
    """
    text = F.col("text")
    for kind in (*BASE_KINDS, random_kind(fit_random_strings(documents))):
        text = _replaced(text, kind, lambda _: F.lit(MASK))
    return documents.withColumn("text", text)


def run_secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the secrets of all documents."""
    return secret_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
