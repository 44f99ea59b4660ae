"""Themes, alone or combined, that go with films on which audience and critics disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.functions.text import canonical_text
from scorelens.operators.itemsets import frequent_sets
from scorelens.plans.catalogue import CATALOGUE_CTE_SQL, catalogue
from scorelens.plans.gaps import POLARIZING_GAP, score_gap_from
from scorelens.session import shared_dir
from scorelens.sources.tables import read_table

MIN_POLARIZING = 3


def film_themes(genres: DataFrame, tags: DataFrame, tag_map: DataFrame) -> DataFrame:
    """(movieID, theme) without repeats: 'genre:' and 'tag:' texts that ignore case and spacing."""
    named = tag_map.select(F.col("id").alias("tagID"), F.concat(F.lit("tag:"), canonical_text("value")).alias("theme"))
    of_tags = tags.select("movieID", "tagID").join(named, "tagID").select("movieID", "theme")
    of_genres = genres.select("movieID", F.concat(F.lit("genre:"), F.trim(F.lower("genre"))).alias("theme"))
    return of_genres.unionByName(of_tags).where("theme IS NOT NULL").distinct()


def polarizing_theme_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of one to three themes that at least three polarizing films share, with how much
    more often films with all of them polarize than films in general (``lift``)."""
    shared_dir(spark)
    films = score_gap_from(catalogue(spark, data_dir)).select(F.col("id").alias("movieID"), (F.col("gap") >= POLARIZING_GAP).alias("polarizing")).checkpoint()
    themes = film_themes(*(read_table(spark, data_dir, t) for t in ("genres", "tags", "tag_map")))
    found = frequent_sets(films.join(themes, "movieID"), "movieID", "theme", "polarizing", MIN_POLARIZING)
    overall = films.agg(F.avg(F.col("polarizing").cast("double"))).first()[0]
    share = F.col("hits") / F.col("groups")
    return found.select(F.col("items").alias("themes"), F.col("groups").alias("films"), F.col("hits").alias("polarizing"), share.alias("share"), F.try_divide(share, F.lit(overall)).alias("lift"))


POLARIZING_THEME_SETS_SQL = rf"""WITH {CATALOGUE_CTE_SQL},
films AS (SELECT id, imdbRating - Metascore >= 30 AS polar FROM catalogue WHERE imdbRating IS NOT NULL AND Metascore IS NOT NULL),
texts AS (SELECT movieID, 'genre:' || trim(lower(genre)) AS theme FROM genres WHERE genre IS NOT NULL
  UNION SELECT movieID, 'tag:' || trim(regexp_replace(lower(nfc_normalize(value)), '\s+', ' ', 'g'))
  FROM tags JOIN tag_map ON tagID = tag_map.id WHERE value IS NOT NULL),
t AS (SELECT id, polar, theme FROM films JOIN texts ON id = movieID),
sets AS (SELECT [theme] AS themes, polar FROM t
  UNION ALL SELECT [a.theme, b.theme], a.polar FROM t a JOIN t b ON a.id = b.id AND a.theme < b.theme
  UNION ALL SELECT [a.theme, b.theme, c.theme], a.polar FROM t a JOIN t b ON a.id = b.id AND a.theme < b.theme
            JOIN t c ON a.id = c.id AND b.theme < c.theme)
SELECT themes, count(*) AS films, count(*) FILTER (polar) AS polarizing, count(*) FILTER (polar) / count(*) AS share,
       count(*) FILTER (polar) / count(*) / (SELECT avg(polar::DOUBLE) FROM films) AS lift
FROM sets GROUP BY themes HAVING count(*) FILTER (polar) >= 3"""
