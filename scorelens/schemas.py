"""Declared schemas of the study's raw tables and of the curated catalogue.

Tables are read with these schemas instead of inferring types. Score and count
columns of the raw catalogue arrive as text; the catalogue holds them as numbers.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Score and measure columns of the raw catalogue that become doubles.
MOVIE_SCORE_COLUMNS = [
    "rtAllCriticsRating", "rtAllCriticsScore", "rtTopCriticsRating", "rtTopCriticsScore",
    "rtAudienceRating", "rtAudienceScore", "imdbRating", "Metascore",
]
# Review and rating counts of the raw catalogue that become bigints.
MOVIE_COUNT_COLUMNS = [
    "rtAllCriticsNumReviews", "rtAllCriticsNumFresh", "rtAllCriticsNumRotten",
    "rtTopCriticsNumReviews", "rtTopCriticsNumFresh", "rtTopCriticsNumRotten",
    "rtAudienceNumRatings",
]
# Column order of the catalogue, as dumped.
MOVIE_MEASURE_ORDER = [
    "rtAllCriticsRating", "rtAllCriticsNumReviews", "rtAllCriticsNumFresh", "rtAllCriticsNumRotten",
    "rtAllCriticsScore", "rtTopCriticsRating", "rtTopCriticsNumReviews", "rtTopCriticsNumFresh",
    "rtTopCriticsNumRotten", "rtTopCriticsScore", "rtAudienceRating", "rtAudienceNumRatings",
    "rtAudienceScore", "imdbRating", "Metascore",
]


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "movies": _struct(
        [("id", T.LongType()), ("title", T.StringType()), ("imdbID", T.LongType()), ("year", T.IntegerType())]
        + [(c, T.StringType()) for c in MOVIE_MEASURE_ORDER]),
    "genres": _struct([("movieID", T.LongType()), ("genre", T.StringType())]),
    "actors": _struct([("movieID", T.LongType()), ("actorID", T.StringType()),
                       ("actorName", T.StringType()), ("ranking", T.IntegerType())]),
    "directors": _struct([("movieID", T.LongType()), ("directorID", T.StringType()),
                          ("directorName", T.StringType())]),
    "tags": _struct([("movieID", T.LongType()), ("tagID", T.LongType()), ("tagWeight", T.LongType())]),
    "tag_map": _struct([("id", T.LongType()), ("value", T.StringType())]),
    "countries": _struct([("movieID", T.LongType()), ("country", T.StringType())]),
    "locations": _struct([("movieID", T.LongType())] + [(f"location{i}", T.StringType()) for i in range(1, 5)]),
    "user_ratings": _struct([("userID", T.LongType()), ("movieID", T.LongType()),
                             ("rating", T.DoubleType()), ("rated_at", T.TimestampType())]),
    "title_lookups": _struct([("title_key", T.StringType()), ("body", T.StringType()),
                              ("fetched_at", T.TimestampType())]),
}

STUDY_TABLES = list(RAW_SCHEMAS)

# Single reviews behind the Tomatometer; they are no part of the raw dump.
CRITIC_REVIEWS = _struct([("criticID", T.LongType()), ("movieID", T.LongType()), ("fresh", T.BooleanType()),
                          ("rating", T.DoubleType()), ("reviewed_on", T.DateType())])

CATALOGUE_SCHEMA = _struct(
    [("id", T.LongType()), ("title", T.StringType()), ("imdbID", T.LongType()), ("year", T.IntegerType())]
    + [(c, T.LongType() if c in MOVIE_COUNT_COLUMNS else T.DoubleType()) for c in MOVIE_MEASURE_ORDER])
