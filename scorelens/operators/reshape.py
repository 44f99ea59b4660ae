"""Reshaping for report tables: long score tables, top-n with a remainder row,
folding totals into buckets, shares and word counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelens.operators.rank import top_k_numbered


def scores_long(df: DataFrame, ids: Sequence[str], columns: Sequence[tuple[str, str]],
                label: str = "Rating", value: str = "Score", position: str | None = None) -> DataFrame:
    """Unpivot ``columns`` (pairs of source column and label) into (ids, label, value).

    NULL values stay as rows. With ``position`` the label's 1-based place in
    ``columns`` is added.
    """
    entries = []
    for i, (src, lab) in enumerate(columns, start=1):
        fields = [F.lit(lab).alias(label), F.col(src).cast("double").alias(value)]
        if position:
            fields.append(F.lit(i).alias(position))
        entries.append(F.struct(*fields))
    return df.select(*ids, F.inline(F.array(*entries)))


def top_n_with_other(counts: DataFrame, label: str, count: str, n: int = 10, other: str = "Other",
                     position: str = "position") -> DataFrame:
    """The ``n`` largest rows (ties by label) plus one ``other`` row with the rest's sum.

    The remainder row is always present (0 when nothing remains) and sits one
    past the last kept row. Its sum is the overall total minus the kept rows'
    total, from one aggregate over the counts; no join is needed. Rows are not
    sorted; order by ``position`` to present them.
    """
    order = [F.col(count).desc(), F.col(label).asc()]
    top = top_k_numbered(counts.select(label, count), order, n, position)
    stats = (top.select(F.lit(0).cast("bigint").alias("_all"), F.col(count).cast("bigint").alias("_top"),
                        F.lit(1).alias("_k"))
             .unionByName(counts.select(F.col(count).cast("bigint").alias("_all"),
                                        F.lit(0).cast("bigint").alias("_top"), F.lit(0).alias("_k")))
             .agg(F.sum("_all").alias("_all"), F.sum("_top").alias("_top"), F.sum("_k").alias("_k")))
    rest = stats.select((F.coalesce(F.col("_k"), F.lit(0)) + 1).cast("int").alias(position),
                        F.lit(other).alias(label),
                        (F.coalesce(F.col("_all"), F.lit(0)) - F.coalesce(F.col("_top"), F.lit(0))).alias(count))
    return top.select(F.col(position).cast("int"), label, F.col(count).cast("bigint")).unionByName(rest)


def fold_into_buckets(totals: DataFrame, label: str, value: str, kept: DataFrame, other: str = "Other",
                      out_value: str | None = None) -> DataFrame:
    """Sum ``value`` per ``label``, with every label not in ``kept`` folded into ``other``.

    ``kept`` is normally a top-n list; Spark broadcasts it when its known row
    bound (from the limit that made it) or its measured size is small, and
    shuffles otherwise.
    """
    keep = kept.select(F.col(label).alias("_kept")).where(F.col("_kept") != other).distinct()
    folded = totals.join(keep, totals[label] == keep["_kept"], "left")
    bucket = F.when(F.col("_kept").isNotNull(), F.col(label)).otherwise(F.lit(other))
    return folded.groupBy(bucket.alias(label)).agg(F.sum(value).cast("bigint").alias(out_value or value))


def share(counts: DataFrame, totals: DataFrame, label: str, count: str, total: str,
          digits: int = 1) -> DataFrame:
    """``count / total * 100`` per label, rounded half-even, with a text label like '2.5%'."""
    pct = F.bround(F.col(count) * F.lit(100.0) / F.col(total), digits)
    joined = counts.join(totals, label, "inner")
    return joined.select(label, count, total, pct.alias("pct"),
                         F.concat(F.regexp_replace(pct.cast("string"), r"\.0$", ""), F.lit("%")).alias("label"))


def weighted_word_counts(df: DataFrame, text: str, weight: str, words_of, stop_words: Sequence[str],
                         word: str = "word", freq: str = "freq") -> DataFrame:
    """Words of ``text`` (by ``words_of``), stop words dropped, weighted by ``weight``."""
    exploded = df.select(F.explode(words_of(F.col(text))).alias(word), F.col(weight))
    return (exploded.where(~F.col(word).isin(list(stop_words)))
            .groupBy(word).agg(F.sum(weight).cast("bigint").alias(freq)))


def position_of(col: Column, labels: Sequence[str]) -> Column:
    """1-based position of ``col`` in ``labels``; 0 when absent."""
    return F.array_position(F.array(*[F.lit(x) for x in labels]), col).cast("int")
