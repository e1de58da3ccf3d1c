"""The licence of every file, from its own text or from its folder.

Texts are cut into sentences, and these into lines and short runs of lines, for
notices often stand beside code or titles without a full stop.  Those that speak
of licences are compared with template sentences by the cosine of their sparse TF-IDF vectors.  A file
without a licence of its own inherits that of the nearest folder above it that
has a licence file.  Each distinct sentence and each distinct folder is looked
at once, however many files share it.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.license_templates import EXTENDED, TEMPLATES, VOCABULARY

MIN_COSINE = 0.75
#: File names whose licence holds for their folder and all below it.
LICENSE_FILE = r"(?i)^(un)?licen[cs]e|^copying|^copyright"
_DECLARED = (r"(?i)SPDX-License-Identifier:\s*(\(*[a-z0-9][\w.+-]*\)*"
             r"(?:\s+(?-i:AND|OR|WITH)\s+\(*[a-z0-9][\w.+-]*\)*)*)")
_WORD = r"[\p{L}\p{N}]+"
_SENTENCE_END = r"(?<=[.!?])\s+|\n\s*\n"
#: Lines joined for comparison; a notice of another length is near enough to the next of these.
LINES_JOINED = (1, 2, 3, 5, 8)


def template_weights() -> tuple[list[tuple[int, str, str, float]], dict[str, float], float]:
    """Unit TF-IDF vectors of the templates, the weight of each word, and that of unknown words.

    Rows are (template, licence, word, weight).  Document frequencies are
    those of the templates; a word in none of them is the rarest.
    """
    counted = [(name, Counter(re.findall(r"\w+", text.lower()))) for name, text in TEMPLATES]
    frequency = Counter(word for _, words in counted for word in words)
    idf = {word: math.log((len(counted) + 1) / (n + 1)) + 1 for word, n in frequency.items()}
    rows = []
    for number, (name, words) in enumerate(counted):
        length = math.sqrt(sum((n * idf[word]) ** 2 for word, n in words.items()))
        rows += [(number, name, word, n * idf[word] / length) for word, n in words.items()]
    return rows, idf, math.log(len(counted) + 1) + 1


def license_sentences(text: Column) -> Column:
    """What ``text`` says with licence vocabulary, with white space and comment marks evened out.

    These are whole sentences, and every run of ``LINES_JOINED`` lines inside one.
    """
    speaks = "(?i)" + "|".join(VOCABULARY)

    def runs(lines: Column) -> Column:
        return F.flatten(F.transform(lines, lambda _, at: F.filter(F.transform(
            F.array(*map(F.lit, LINES_JOINED)), lambda n: F.array_join(F.slice(lines, at + 1, n), " ")),
            lambda run: run.rlike(speaks))))

    sentences = F.filter(F.split(text, _SENTENCE_END), lambda one: one.rlike(speaks))
    # The lines are an element of an array, so that they are split once and not for every run.
    parts = F.flatten(F.transform(F.transform(sentences, lambda one: F.split(one, r"\s*[\n\r]\s*")), runs))
    even = F.transform(F.concat(sentences, parts), lambda one: F.trim(F.regexp_replace(one, r"[\s#*/;]+", " ")))
    return F.when(text.rlike(speaks), F.array_distinct(even))


def declared_license(sentence: Column) -> Column:
    """The licence that an SPDX line in ``sentence`` names, null without one.

    "Only" and "or later" are left off.  Of several licences in an expression
    the last by name counts; exceptions to a licence are passed over.
    """
    stated = F.regexp_extract(sentence, _DECLARED, 1)
    names = F.split(F.regexp_replace(stated, r"(?i)\s+WITH\s+[\w.+-]+|[()]", ""), r"(?i)\s+(?:AND|OR)\s+")
    listed = F.create_map(*(F.lit(part) for name in sorted({name for name, _ in TEMPLATES}) for part in (name.lower(), name)))

    def plain(name: Column) -> Column:
        short = F.regexp_replace(F.trim(name), r"(?i)(-only|-or-later|\+)$", "")
        return F.coalesce(F.try_element_at(listed, F.lower(short)), short)

    return F.when(stated != "", F.array_max(F.transform(names, plain)))


def match_sentences(sentences: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """The licence of each distinct ``sentence``: sentence, license, cosine; others are absent.

    Equally close templates are decided by the licence's name.  An SPDX line
    names its licence itself, listed or not, and has a cosine of 1.
    """
    named = sentences.select("sentence", declared_license(F.col("sentence")).alias("license"), F.lit(1.0).alias("cosine"))
    sentences = named.where("license IS NULL")
    rows, idf, unknown = template_weights()
    spark = sentences.sparkSession
    # The tables of templates have a fixed size.
    templates = F.broadcast(spark.createDataFrame(rows, "template int, license string, word string, weight double"))
    weights = F.broadcast(spark.createDataFrame(list(idf.items()), "word string, idf double"))
    words = (sentences.select("sentence", F.explode(F.regexp_extract_all(F.lower("sentence"), F.lit(_WORD), F.lit(0)))
                              .alias("word")).groupBy("sentence", "word").agg(F.count(F.lit(1)).alias("n"))
             .join(weights, "word", "left").withColumn("value", F.col("n") * F.coalesce("idf", F.lit(unknown))))
    lengths = words.groupBy("sentence").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("length"))
    return (words.join(templates, "word").groupBy("sentence", "template", "license")
            .agg(F.sum(F.col("value") * F.col("weight")).alias("dot")).join(lengths, "sentence")
            .select("sentence", "license", F.round(F.col("dot") / F.col("length"), 6).alias("cosine"))
            .where(F.col("cosine") >= min_cosine)
            .groupBy("sentence").agg(F.max(F.struct("cosine", "license")).alias("best"))
            .select("sentence", "best.license", "best.cosine")
            .unionByName(named.where("license IS NOT NULL")))


def _folder(path: Column) -> Column:
    """The folder of a path, without a slash at its end; the root is empty."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def _above(folder: Column) -> Column:
    """A folder and all folders above it, the root included."""
    parts = F.split(folder, "/")
    return F.when(folder == "", F.array(F.lit(""))).otherwise(F.concat(F.array(F.lit("")), F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))))


def scan_licenses(files: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Find the licence of every file of ``files`` (path, text).

    Returns one row per input row: path, license (null if none is found),
    cosine (of the sentence that decided, null if inherited) and found_in (the
    path itself, or the folder whose licence file holds).  Of several licences
    in a text the closest match counts, then the later name; the terms that a
    longer licence shares with a shorter one count for the longer.  Null texts have no licence of
    their own, null paths inherit none; rows with an equal path are one file
    and share a result; an empty table gives an empty result; other columns
    are ignored.
    """
    stated = (files.select("path", F.explode(license_sentences(F.col("text"))).alias("sentence"))
              .where("path IS NOT NULL"))
    matches = match_sentences(stated.select("sentence").distinct(), min_cosine)
    found = F.struct("cosine", "license")
    own = stated.join(matches, "sentence").groupBy("path").agg(F.max(found).alias("own"), *(
        F.max(F.when(F.col("license") == longer, found)).alias(longer) for longer in EXTENDED))
    for longer, shorter in EXTENDED.items():
        own = own.withColumn("own", F.when(F.col("own.license") == shorter, F.coalesce(F.col(longer), "own")).otherwise(F.col("own")))
    own = own.select("path", "own")
    by_folder = (own.where(F.element_at(F.split("path", "/"), -1).rlike(LICENSE_FILE))
                 .groupBy(_folder(F.col("path")).alias("above")).agg(F.max("own").alias("held")))
    folders = files.where("path IS NOT NULL").select(_folder(F.col("path")).alias("folder")).distinct()
    inherited = (folders.select("folder", F.explode(_above(F.col("folder"))).alias("above")).join(by_folder, "above")
                 .groupBy("folder").agg(F.max_by(F.struct("above", "held.license"), F.length("above")).alias("nearest")))
    return (files.select("path", _folder(F.col("path")).alias("folder")).join(own, "path", "left")
            .join(inherited, "folder", "left")
            .select("path", F.coalesce("own.license", "nearest.license").alias("license"), F.col("own.cosine").alias("cosine"),
                    F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("nearest.above")).alias("found_in")))
