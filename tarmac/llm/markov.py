"""Character Markov models of two classes of strings, as column expressions.

Characters are read as symbols of a fixed alphabet; all others share symbol 0,
which also stands before the first character.  A model is the log-likelihood
ratio of every run of ``order`` symbols, so its size is fixed by the alphabet
and it travels inside the query as one constant array.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Observations that the shorter context counts for when a longer one is rare.
_BACKOFF = 2.0


@dataclass(frozen=True)
class Alphabet:
    """Each character of ``characters`` is a symbol of its own; ``order`` symbols make a gram."""

    characters: str
    order: int

    @property
    def size(self) -> int:
        return len(self.characters) + 1

    def symbols(self, text: Column) -> Column:
        return F.transform(F.filter(F.split(text, ""), lambda char: char != ""),
                           lambda char: F.instr(F.lit(self.characters), char))

    def grams(self, text: Column) -> Column:
        """The number of the gram that ends at each character of ``text``."""
        symbols = self.symbols(text)
        numbers = F.concat(F.array_repeat(F.lit(0), self.order - 1), symbols)
        for before in range(self.order - 2, -1, -1):
            # The shifted arrays differ in length; grams past the end are null.
            numbers = F.zip_with(numbers, F.concat(F.array_repeat(F.lit(0), before), symbols),
                                 lambda number, symbol: number * self.size + symbol)
        return F.filter(numbers, lambda number: number.isNotNull())


@dataclass(frozen=True)
class RatioModel:
    """log P(gram's last symbol | the ones before, class true) minus the same for class false."""

    alphabet: Alphabet
    ratios: tuple[float, ...]

    def score(self, text: Column) -> Column:
        """Sum of the log-likelihood ratios over all characters of ``text``."""
        table = F.split(F.lit(",".join(f"{ratio:.4f}" for ratio in self.ratios)), ",").cast("array<double>")
        kept = self.alphabet.size ** (self.alphabet.order - 1)

        def step(state: Column, symbol: Column) -> Column:
            gram = state["gram"] % kept * self.alphabet.size + symbol
            return F.struct(gram.alias("gram"), (state["total"] + F.get(table, gram)).alias("total"))

        start = F.struct(F.lit(0).alias("gram"), F.lit(0.0).alias("total"))
        return F.aggregate(self.alphabet.symbols(text), start, step, lambda state: state["total"])


def fit_ratio(labelled: DataFrame, alphabet: Alphabet) -> RatioModel:
    """Fit both models on ``labelled`` (text, label boolean), every row counting once or by its ``weight``, if there is one.

    Counts of long contexts are interpolated with those of shorter ones, down
    to single symbols and an even distribution.  Only the finished table, of
    fixed length, reaches the Spark driver.
    """
    size, order = alphabet.size, alphabet.order
    weight = F.col("weight") if "weight" in labelled.columns else F.lit(1)
    counts = (labelled.where("label IS NOT NULL AND text IS NOT NULL")
              .select("label", weight.alias("weight"), F.explode(alphabet.grams(F.col("text"))).alias("gram"))
              .groupBy("label", "gram").agg(F.sum("weight").alias("n")))
    model = (labelled.sparkSession.range(size ** order).select(F.col("id").cast("int").alias("gram"))
             .select("gram", F.explode(F.array(F.lit(True), F.lit(False))).alias("label"))
             .join(counts, ["label", "gram"], "left").fillna(0, ["n"])
             .withColumn("p", F.lit(1.0 / size)))
    for length in range(1, order + 1):
        ending = F.col("gram") % size ** length
        seen = F.sum("n").over(Window.partitionBy("label", ending))
        context = F.sum("n").over(Window.partitionBy("label", F.floor(ending / size)))
        model = model.withColumn("seen", seen).withColumn("context", context).withColumn(
            "p", (F.col("seen") + _BACKOFF * F.col("p")) / (F.col("context") + _BACKOFF))
    ratios = (model.groupBy("gram").agg(F.sum(F.when(F.col("label"), F.log("p")).otherwise(-F.log("p"))).alias("ratio"))
              .agg(F.transform(F.array_sort(F.collect_list(F.struct("gram", "ratio"))), lambda x: x["ratio"])).first()[0])
    return RatioModel(alphabet, tuple(ratios))
