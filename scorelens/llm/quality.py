"""A text quality classifier made of readable rules that runs as one column expression.

Statistics of a text (how long its words are, how many differ, how much of it is
capitals, symbols or repeated lines) go into small decision trees. Every path in
a tree is a rule, a conjunction of comparisons. A logistic regression with a
lasso penalty weighs the rules and drops most of them, and the rest are compiled
into a Spark expression of the text, so scoring runs no Python.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.llm.storage import kept, table, text_or_empty

#: (statistic, comparison, threshold)
Condition = tuple[str, str, float]
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZÀÂÄÇÈÉÊËÍÎÏÑÓÔÖÙÚÛÜ"
SYMBOLS = "!#$%&*+/<=>@[\\]^_{|}~"


STATISTICS = ("length", "word_length", "different_words", "different_lines", "capitals", "symbols", "digits", "stops")


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often ``use`` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def statistics(text: Column) -> Column:
    """What the rules may look at, as one struct. All are 0 for an empty text."""
    def without(characters: str) -> Column:
        return F.char_length(F.translate(text, characters, ""))

    words, lines = F.split(text, " "), F.split(text, "\n")
    counted = F.struct(F.char_length(text).alias("length"), F.size(words).alias("words"), F.size(F.array_distinct(words)).alias("different_words"),
                       F.size(lines).alias("lines"), F.size(F.array_distinct(lines)).alias("different_lines"),
                       without(CAPITALS).alias("capitals"), without(SYMBOLS).alias("symbols"), without("0123456789").alias("digits"), without(".,;:?").alias("stops"))

    def shares(n: Column) -> Column:
        length = n["length"].cast("double")
        found = {
            "length": F.log1p(length), "word_length": (length - n["words"] + 1) / n["words"],
            # A logarithmic ratio, since long texts repeat common words anyway.
            "different_words": F.log1p(n["different_words"].cast("double")) / F.log1p(n["words"].cast("double")),
            "different_lines": n["different_lines"] / n["lines"],
            **{c: (length - n[c]) / length for c in ("capitals", "symbols", "digits", "stops")},
        }
        return F.struct(*[F.when(length > 0, found[name]).otherwise(0.0).alias(name) for name in STATISTICS])

    return _bound(counted, shares)


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; ``score`` is the probability of label 1."""

    bias: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]

    def score(self, stats: dict[str, Column] | Column) -> Column:
        total = F.lit(self.bias)
        for conditions, weight in self.rules:
            total = total + F.when(_holds(conditions, stats), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _holds(conditions: tuple[Condition, ...], stats: dict[str, Column] | Column) -> Column:
    out = F.lit(True)
    for name, sign, value in conditions:
        out = out & (stats[name] <= value if sign == "<=" else stats[name] > value)
    return out


def tree_paths(description: str, names: list[str]) -> list[tuple[Condition, ...]]:
    """All paths from a root to a node, read from Spark's description of a tree model."""
    paths, path = [], []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)", line)
        if found:
            depth = len(found[1])
            path = [p for p in path if p[0] < depth] + [(depth, (names[int(found[2])], found[3], float(found[4])))]
            paths.append(tuple(c for _, c in path))
    return list(dict.fromkeys(paths))


def fit_rules(rows: DataFrame, label: str = "label", trees: int = 12, depth: int = 3, penalty: float = 5e-4) -> RuleModel:
    """Fit a rule model to rows of statistics and a 0/1 label.

    Rows with a null label are skipped. With fewer than two different labels
    there is nothing to tell apart: the score is then the same for all texts.
    """
    names = [c for c in rows.columns if c != label]
    rows = rows.where(F.col(label).isNotNull()).withColumn(label, F.col(label).cast("double"))
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if len(counts) < 2:
        ones, n = counts.get(1.0, 0), sum(counts.values())
        return RuleModel(math.log((ones + 1) / (n - ones + 1)), ())
    featured = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    grown = GBTClassifier(labelCol=label, maxIter=trees, maxDepth=depth, seed=7).fit(featured)
    paths = tree_paths(grown.toDebugString, names)
    flags = rows.select(label, *[_holds(p, {n: F.col(n) for n in names}).cast("double").alias(f"rule{i}") for i, p in enumerate(paths)])
    flagged = VectorAssembler(inputCols=flags.columns[1:], outputCol="features").transform(flags).select(label, "features")
    fitted = LogisticRegression(labelCol=label, elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(flagged)
    weights = fitted.coefficients.toArray().tolist()
    return RuleModel(float(fitted.intercept), tuple((p, w) for p, w in zip(paths, weights) if w))


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents never gives labels; they measure the model."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def train(measured: DataFrame, labels: DataFrame, most_rows: int = 40_000) -> RuleModel:
    """Fit rules to the labelled documents that are not held out, at most about ``most_rows`` of them.

    ``measured`` has ``doc_id`` and the statistics. A larger set of labels is thinned by a hash of the id.
    """
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull()).select("doc_id", F.col("quality").alias("label"))
    share = min(1.0, most_rows / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(1_000_000)) < share * 1_000_000)
    return fit_rules(kept(measured.join(chosen, "doc_id").drop("doc_id"), "quality", "training"))


def measure(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.inline(F.array(statistics(text_or_empty()))))


def quality_scores(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """The quality score of every document, by a model fitted to the labels that are not held out."""
    measured = kept(measure(table(spark, data_dir, "documents")), "quality", "statistics")
    model = train(measured, table(spark, data_dir, "labels"))
    score = model.score({c: F.col(c) for c in measured.columns})
    return measured.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def keep_good_texts(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Documents that the classifier accepts, all columns unchanged; an empty or null text is scored like any other."""
    measured = kept(docs.withColumn("_statistics", statistics(text_or_empty())), "quality", "documents")
    model = train(measured.select("doc_id", "_statistics.*"), labels)
    score = model.score({c: F.col(f"_statistics.{c}") for c in measured.schema["_statistics"].dataType.names})
    return measured.where(score >= threshold).select(*docs.columns)
