"""Where audiences and critics disagree: score gaps, polarizing films, and their
genres, tags and countries.

The gap is the audience IMDb score minus the critics' Metascore, signed, over
films both have rated. A film is polarizing when the audience rates it at least
30 points above the critics; the test is one-sided by design.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.functions.text import TAG_STOP_WORDS, words
from scorelens.operators.gaps import at_least, count_by, gap_by_category
from scorelens.operators.gaps import score_gap as gap_rows
from scorelens.operators.joins import with_links
from scorelens.operators.rank import top_k_numbered
from scorelens.operators.reshape import fold_into_buckets, share, top_n_with_other, weighted_word_counts
from scorelens.plans.catalogue import CATALOGUE_CTE_SQL, catalogue
from scorelens.sources.tables import read_table

POLARIZING_GAP = 30
TOP_GAPS = 20
TOP_GENRES = 10
MIN_TAG_COUNT = 3


# ------------------------------------------------------------ DataFrame steps

def score_gap_from(catalogue_df: DataFrame) -> DataFrame:
    """Films rated by both IMDb and the Metascore with their signed gap (unordered)."""
    return gap_rows(catalogue_df, "imdbRating", "Metascore", ["id", "title", "imdbRating", "Metascore"])


def polarizing_from(gap_df: DataFrame) -> DataFrame:
    """Gap rows the audience rates at least 30 points above the critics (unordered)."""
    return at_least(gap_df, "gap", POLARIZING_GAP)


def polarizing_tags_from(polarizing_df: DataFrame, tags: DataFrame, tag_map: DataFrame) -> DataFrame:
    """Polarizing films joined through the tag bridge to the tag text; untagged films drop out."""
    tagged = with_links(polarizing_df, tags, columns=["tagID", "tagWeight"])
    dictionary = tag_map.select(F.col("id").alias("_tid"), "value")
    return (tagged.join(dictionary, tagged["tagID"] == dictionary["_tid"], "inner").drop("_tid")
            .select("id", "title", "imdbRating", "Metascore", "gap", "tagID", "tagWeight", "value"))


def polarizing_tag_counts_from(polarizing_tags_df: DataFrame) -> DataFrame:
    """(tag, count) per exact tag text (unordered)."""
    return count_by(polarizing_tags_df, "value", "tag")


def polarizing_genre_counts_from(polarizing_df: DataFrame, genres: DataFrame) -> DataFrame:
    """(Genre, Count) per genre link of polarizing films (unordered)."""
    joined = with_links(polarizing_df.select("id"), genres, columns=["genre"])
    return count_by(joined, "genre", "Genre", "Count")


def genre_rated_counts_from(catalogue_df: DataFrame, genres: DataFrame) -> DataFrame:
    """(Genre, count) of genre links of films rated by both IMDb and the Metascore."""
    rated = catalogue_df.where(F.col("imdbRating").isNotNull() & F.col("Metascore").isNotNull()).select("id")
    joined = with_links(rated, genres, columns=["genre"])
    return joined.groupBy(F.col("genre").alias("Genre")).agg(F.count(F.lit(1)).alias("count"))


def top_genres_with_other_from(genre_counts_df: DataFrame) -> DataFrame:
    """The ten largest genres plus 'Other', numbered (unordered rows)."""
    return top_n_with_other(genre_counts_df, "Genre", "Count", TOP_GENRES)


def collapse_genre_totals_from(rated_counts_df: DataFrame, top_df: DataFrame) -> DataFrame:
    """Rated totals per kept genre, with every other genre summed into 'Other'."""
    return fold_into_buckets(rated_counts_df, "Genre", "count", top_df.select("Genre"), out_value="totalCount")


def polarizing_genre_share_from(top_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Share of both-rated films that are polarizing, per kept genre and 'Other'."""
    return share(top_df.select("Genre", "Count"), totals_df, "Genre", "Count", "totalCount")


def polarizing_tag_words_from(tag_counts_df: DataFrame) -> DataFrame:
    """Words of tags seen at least three times, weighted by the tag's count."""
    frequent = tag_counts_df.where(F.col("count") >= MIN_TAG_COUNT)
    return weighted_word_counts(frequent, "tag", "count", words, TAG_STOP_WORDS)


# ------------------------------------------------------------------- the jobs

def _gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_gap_from(catalogue(spark, data_dir))


def _polarizing(spark: SparkSession, data_dir: str) -> DataFrame:
    return polarizing_from(_gaps(spark, data_dir))


def _polarizing_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return polarizing_tags_from(_polarizing(spark, data_dir), read_table(spark, data_dir, "tags"),
                                read_table(spark, data_dir, "tag_map"))


def _polarizing_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return polarizing_genre_counts_from(_polarizing(spark, data_dir), read_table(spark, data_dir, "genres"))


def score_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rated film's signed IMDb minus Metascore gap, largest first."""
    return _gaps(spark, data_dir).orderBy(F.col("gap").desc())


def polarizing_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films the audience rates at least 30 points above the critics, largest gap first."""
    return _polarizing(spark, data_dir).orderBy(F.col("gap").desc())


def polarizing_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarizing films with the text of each of their tags."""
    return _polarizing_tags(spark, data_dir)


def polarizing_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each tag text is attached to polarizing films, most frequent first."""
    return polarizing_tag_counts_from(_polarizing_tags(spark, data_dir)).orderBy(F.col("count").desc())


def polarizing_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarizing films per genre, most first; a film counts in each of its genres."""
    return _polarizing_genre_counts(spark, data_dir).orderBy(F.col("Count").desc())


def genre_rated_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre, films rated by both IMDb and the Metascore: the share denominators."""
    return genre_rated_counts_from(catalogue(spark, data_dir), read_table(spark, data_dir, "genres"))


def top_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty films with the largest audience-over-critics gap, numbered."""
    order = [F.col("gap").desc(), F.col("id").asc()]
    top = top_k_numbered(_gaps(spark, data_dir), order, TOP_GAPS)
    return top.select(F.col("position").cast("int"), F.col("title").alias("Title"), "imdbRating", "Metascore", "gap")


def top_genres_with_other(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten genres with most polarizing films and an 'Other' row for the rest."""
    return top_genres_with_other_from(_polarizing_genre_counts(spark, data_dir)).orderBy("position")


def collapse_genre_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-genre rated totals folded into the top-ten buckets and 'Other'."""
    return collapse_genre_totals_from(genre_rated_counts(spark, data_dir), top_genres_with_other(spark, data_dir))


def polarizing_genre_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of both-rated films that are polarizing, per top genre and 'Other'."""
    cat = catalogue(spark, data_dir)
    genres = read_table(spark, data_dir, "genres")
    top = top_genres_with_other_from(polarizing_genre_counts_from(polarizing_from(score_gap_from(cat)), genres))
    totals = collapse_genre_totals_from(genre_rated_counts_from(cat, genres), top)
    return polarizing_genre_share_from(top, totals)


def polarizing_tag_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of frequent polarizing tags, weighted by tag frequency, for a word cloud."""
    return polarizing_tag_words_from(polarizing_tag_counts_from(_polarizing_tags(spark, data_dir)))


def gap_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean gap of all both-rated films per genre, with the polarizing count."""
    joined = with_links(_gaps(spark, data_dir), read_table(spark, data_dir, "genres"), columns=["genre"])
    return gap_by_category(joined, "genre", "Genre", threshold=POLARIZING_GAP)


def gap_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean gap of all both-rated films per tag text, plain and weighted by tag votes."""
    gaps = _gaps(spark, data_dir).select("id", "gap")
    tagged = with_links(gaps, read_table(spark, data_dir, "tags"), columns=["tagID", "tagWeight"])
    dictionary = read_table(spark, data_dir, "tag_map").select(F.col("id").alias("_tid"), "value")
    joined = tagged.join(dictionary, tagged["tagID"] == dictionary["_tid"], "inner")
    return gap_by_category(joined, "value", "tag", weight="tagWeight")


def country_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per production country: films, mean scores and polarizing films."""
    cat = catalogue(spark, data_dir).select("id", "imdbRating", "Metascore")
    countries = read_table(spark, data_dir, "countries").where(F.col("country").isNotNull())
    pairs = with_links(cat, countries.select("movieID", "country").distinct(), columns=["country"])
    polar = F.coalesce(F.col("imdbRating") - F.col("Metascore") >= POLARIZING_GAP, F.lit(False))
    return pairs.groupBy("country").agg(
        F.count(F.lit(1)).alias("movies"), F.avg("imdbRating").alias("imdbRating"),
        F.avg("Metascore").alias("Metascore"), F.count_if(polar).alias("polarizing"))


def polarizing_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release decade: films rated by both IMDb and the Metascore, how many are
    polarizing, their share in percent and the mean gap."""
    gaps = gap_rows(catalogue(spark, data_dir), "imdbRating", "Metascore", ["year"])
    decade = (F.col("year") - F.pmod(F.col("year"), F.lit(10))).cast("int")
    return (gaps.groupBy(decade.alias("decade"))
            .agg(F.count(F.lit(1)).alias("rated"), F.count_if(F.col("gap") >= POLARIZING_GAP).alias("polarizing"),
                 F.avg("gap").alias("mean_gap"))
            .withColumn("pct", F.bround(F.col("polarizing") * F.lit(100.0) / F.col("rated"), 1))
            .orderBy("decade"))


def critics_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films the critics rate at least 30 points above the audience, widest gap first.

    The polarizing test is one-sided on purpose; this is its mirror image, so
    both kinds of disagreement can be read side by side.
    """
    return _gaps(spark, data_dir).where(F.col("gap") <= -POLARIZING_GAP).orderBy(F.col("gap").asc())


def gap_by_canonical_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean gap per tag after merging dictionary variants that differ only in case,
    spacing or Unicode form, with the number of merged tag ids."""
    from scorelens.functions.text import canonical_text
    gaps = _gaps(spark, data_dir).select("id", "gap")
    tagged = with_links(gaps, read_table(spark, data_dir, "tags"), columns=["tagID", "tagWeight"])
    dictionary = read_table(spark, data_dir, "tag_map").select(F.col("id").alias("_tid"),
                                                               canonical_text("value").alias("canonical"))
    joined = tagged.join(dictionary, tagged["tagID"] == dictionary["_tid"], "inner")
    return joined.groupBy(F.col("canonical").alias("tag")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("gap").alias("mean_gap"),
        F.try_divide(F.sum(F.col("tagWeight") * F.col("gap")), F.sum("tagWeight")).alias("weighted_gap"),
        F.count_distinct("tagID").alias("variants"))


# ---------------------------------------------------------------- DuckDB texts

_GAP_CTE = f"""{CATALOGUE_CTE_SQL},
gap AS (
  SELECT id, title, imdbRating, Metascore, imdbRating - Metascore AS gap
  FROM catalogue WHERE imdbRating IS NOT NULL AND Metascore IS NOT NULL),
polar AS (SELECT * FROM gap WHERE gap >= 30)"""

SCORE_GAP_SQL = f"WITH {_GAP_CTE} SELECT * FROM gap ORDER BY gap DESC"
POLARIZING_MOVIES_SQL = f"WITH {_GAP_CTE} SELECT * FROM polar ORDER BY gap DESC"
POLARIZING_TAGS_SQL = f"""WITH {_GAP_CTE}
SELECT p.id, p.title, p.imdbRating, p.Metascore, p.gap, t.tagID, t.tagWeight, m.value
FROM polar p JOIN tags t ON p.id = t.movieID JOIN tag_map m ON t.tagID = m.id"""
POLARIZING_TAG_COUNTS_SQL = f"""WITH {_GAP_CTE}
SELECT m.value AS tag, count(*) AS count
FROM polar p JOIN tags t ON p.id = t.movieID JOIN tag_map m ON t.tagID = m.id
GROUP BY m.value ORDER BY count DESC"""
POLARIZING_GENRE_COUNTS_SQL = f"""WITH {_GAP_CTE}
SELECT g.genre AS Genre, count(*) AS Count FROM polar p JOIN genres g ON p.id = g.movieID
GROUP BY g.genre ORDER BY Count DESC"""
GENRE_RATED_COUNTS_SQL = f"""WITH {CATALOGUE_CTE_SQL}
SELECT g.genre AS Genre, count(*) AS count FROM catalogue m JOIN genres g ON m.id = g.movieID
WHERE m.imdbRating IS NOT NULL AND m.Metascore IS NOT NULL GROUP BY g.genre"""
TOP_GAPS_SQL = f"""WITH {_GAP_CTE}
SELECT CAST(row_number() OVER (ORDER BY gap DESC, id) AS INTEGER) AS position, title AS Title,
       imdbRating, Metascore, gap
FROM gap ORDER BY gap DESC, id LIMIT 20"""

_TOP_GENRES_CTE = f"""{_GAP_CTE},
counts AS (SELECT g.genre AS Genre, count(*) AS Count FROM polar p JOIN genres g ON p.id = g.movieID
           GROUP BY g.genre),
ranked AS (SELECT Genre, Count, row_number() OVER (ORDER BY Count DESC, Genre) AS position FROM counts),
top AS (
  SELECT CAST(position AS INTEGER) AS position, Genre, Count FROM ranked WHERE position <= 10
  UNION ALL
  SELECT CAST((SELECT count(*) FROM ranked WHERE position <= 10) + 1 AS INTEGER), 'Other',
         CAST(coalesce((SELECT sum(Count) FROM ranked WHERE position > 10), 0) AS BIGINT)),
rated AS (SELECT g.genre AS Genre, count(*) AS count FROM catalogue m JOIN genres g ON m.id = g.movieID
          WHERE m.imdbRating IS NOT NULL AND m.Metascore IS NOT NULL GROUP BY g.genre),
totals AS (
  SELECT CASE WHEN Genre IN (SELECT Genre FROM top WHERE Genre <> 'Other') THEN Genre ELSE 'Other' END
         AS Genre, CAST(sum(count) AS BIGINT) AS totalCount
  FROM rated GROUP BY 1)"""

TOP_GENRES_WITH_OTHER_SQL = f"WITH {_TOP_GENRES_CTE} SELECT * FROM top ORDER BY position"
COLLAPSE_GENRE_TOTALS_SQL = f"WITH {_TOP_GENRES_CTE} SELECT * FROM totals"
# The share is rounded half-even from exact integers: 1000 * Count / totalCount in tenths.
POLARIZING_GENRE_SHARE_SQL = f"""WITH {_TOP_GENRES_CTE},
s AS (SELECT t.Genre, t.Count, c.totalCount,
             CAST(t.Count AS HUGEINT) * 1000 // c.totalCount AS q,
             CAST(t.Count AS HUGEINT) * 1000 % c.totalCount AS r
      FROM top t JOIN totals c ON t.Genre = c.Genre),
p AS (SELECT Genre, Count, totalCount,
             (q + CASE WHEN 2 * r > totalCount OR (2 * r = totalCount AND q % 2 = 1) THEN 1 ELSE 0 END) / 10.0
             AS pct FROM s)
SELECT Genre, Count, totalCount, pct,
       regexp_replace(CAST(pct AS VARCHAR), '\\.0$', '') || '%' AS label FROM p"""

POLARIZING_TAG_WORDS_SQL = f"""WITH {_GAP_CTE},
counts AS (SELECT m.value AS tag, count(*) AS count
           FROM polar p JOIN tags t ON p.id = t.movieID JOIN tag_map m ON t.tagID = m.id GROUP BY m.value),
w AS (SELECT unnest(regexp_split_to_array(lower(tag), '[^\\p{{L}}\\p{{M}}]+')) AS word, count
      FROM counts WHERE count > 2)
SELECT word, CAST(sum(count) AS BIGINT) AS freq FROM w
WHERE word <> '' AND word NOT IN ('a', 'an', 'and', 'at', 'by', 'for', 'in', 'is', 'it', 'of', 'on', 'or',
                                  'the', 'to', 'with')
GROUP BY word"""

GAP_BY_GENRE_SQL = f"""WITH {_GAP_CTE}
SELECT g.genre AS Genre, count(*) AS n, avg(gap) AS mean_gap, count(*) FILTER (WHERE gap >= 30) AS n_polarizing
FROM gap JOIN genres g ON gap.id = g.movieID GROUP BY g.genre"""
GAP_BY_TAG_SQL = f"""WITH {_GAP_CTE}
SELECT m.value AS tag, count(*) AS n, avg(gap) AS mean_gap, sum(t.tagWeight * gap) / sum(t.tagWeight) AS weighted_gap
FROM gap JOIN tags t ON gap.id = t.movieID JOIN tag_map m ON t.tagID = m.id GROUP BY m.value"""
COUNTRY_SCORES_SQL = f"""WITH {CATALOGUE_CTE_SQL},
pairs AS (SELECT DISTINCT m.id, c.country, m.imdbRating, m.Metascore
          FROM catalogue m JOIN countries c ON m.id = c.movieID WHERE c.country IS NOT NULL)
SELECT country, count(*) AS movies, avg(imdbRating) AS imdbRating, avg(Metascore) AS Metascore,
       count(*) FILTER (WHERE imdbRating - Metascore >= 30) AS polarizing
FROM pairs GROUP BY country"""

CRITICS_FAVORITES_SQL = f"WITH {_GAP_CTE} SELECT * FROM gap WHERE gap <= -30 ORDER BY gap"
GAP_BY_CANONICAL_TAG_SQL = f"""WITH {_GAP_CTE},
canon AS (SELECT id, trim(regexp_replace(lower(nfc_normalize(value)), '\\s+', ' ', 'g')) AS tag FROM tag_map)
SELECT c.tag, count(*) AS n, avg(gap) AS mean_gap, sum(t.tagWeight * gap) / sum(t.tagWeight) AS weighted_gap,
       count(DISTINCT t.tagID) AS variants
FROM gap JOIN tags t ON gap.id = t.movieID JOIN canon c ON t.tagID = c.id GROUP BY c.tag"""
POLARIZING_BY_DECADE_SQL = f"""WITH {_GAP_CTE},
d AS (SELECT CAST(m.year - m.year % 10 AS INTEGER) AS decade, count(*) AS rated,
             count(*) FILTER (WHERE gap >= 30) AS polarizing, avg(gap) AS mean_gap
      FROM gap JOIN catalogue m ON gap.id = m.id GROUP BY 1),
q AS (SELECT *, CAST(polarizing AS HUGEINT) * 1000 // rated AS q, CAST(polarizing AS HUGEINT) * 1000 % rated AS r
      FROM d)
SELECT decade, rated, polarizing, mean_gap,
       (q + CASE WHEN 2 * r > rated OR (2 * r = rated AND q % 2 = 1) THEN 1 ELSE 0 END) / 10.0 AS pct
FROM q ORDER BY decade"""
