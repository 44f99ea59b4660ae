"""Readers, writers, table loading and the fetch loop."""

import json
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelens.plans import exports, lookups, quality
from scorelens.schemas import RAW_SCHEMAS
from scorelens.sources.tables import SchemaMismatch, read_table
from scorelens.sources.text import (parse_lines, read_delimited, read_jsonl, read_lines, reject_lines,
                                    table_files, write_jsonl, write_tsv)
from tests.compare import assert_same_rows, rows_of_spark


def test_tsv_round_trip_keeps_awkward_text(spark, scratch):
    # made-up titles with padding, quotes, tabs, line breaks and accents
    titles = ["  padded  ", 'quote " in', "tab\there", "line\nbreak", None, "Renée", '"quoted"', "x" * 600]
    df = spark.createDataFrame(list(enumerate(titles)), "id long, title string")
    write_tsv(df.repartition(3), f"{scratch}/t")
    back = read_delimited(spark, f"{scratch}/t", df.schema)
    assert sorted(rows_of_spark(back), key=lambda r: r[0]) == [(i, t) for i, t in enumerate(titles)]


def test_jsonl_keeps_null_fields(spark, scratch):
    df = spark.createDataFrame([(1, None)], "k long, b string")
    write_jsonl(df.coalesce(1), f"{scratch}/j")
    part = [f for f in os.listdir(f"{scratch}/j") if f.endswith(".json")][0]
    assert json.loads(open(f"{scratch}/j/{part}").read().strip()) == {"k": 1, "b": None}
    assert rows_of_spark(read_jsonl(spark, f"{scratch}/j", df.schema)) == [(1, None)]


def test_raw_latin1_lines_are_filtered_before_parsing(spark, scratch):
    # a made-up raw dump: a truncated name with a lone quote must not swallow later rows
    raw = 'movieID\tname\tranking\n1\tRen\xe9 "Bob\t\\N\n2\tAl "Long...\t3\n3\tZoe\t4\n'
    with open(f"{scratch}/actors.dat", "wb") as fh:
        fh.write(raw.encode("latin-1"))
    lines = read_lines(spark, f"{scratch}/actors.dat", "latin1")
    kept, rejected = reject_lines(lines)
    schema = T.StructType([T.StructField("movieID", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("ranking", T.IntegerType())])
    rows = sorted(rows_of_spark(parse_lines(kept, schema)), key=lambda r: r[0])
    assert rows == [(1, 'René "Bob', None), (3, "Zoe", 4)]
    assert rejected.count() == 1


def test_table_files_rename_the_tag_tables_and_refuse_collisions(spark, scratch):
    for name in ["tags.json", "movie_tags.json", "movie_genres.json", "movies.json"]:
        open(f"{scratch}/{name}", "w").close()
    for folder in (scratch, f"file:{scratch}/"):
        assert set(table_files(spark, folder, ".json")) == {"tags", "tag_map", "genres", "movies"}
    with pytest.raises(ValueError, match="tags"):
        table_files(spark, scratch, ".json", renames={})


def test_register_directory_reads_and_names_views(spark, scratch):
    from scorelens.sources.text import register_directory
    # made-up JSON Lines tables named as in a raw dump
    with open(f"{scratch}/movie_tags.json", "w") as fh:
        fh.write('{"movieID": 1, "tagID": 7, "tagWeight": 2}\n')
    with open(f"{scratch}/tags.json", "w") as fh:
        fh.write('{"id": 7, "value": "dark"}\n')
    tables = register_directory(spark, scratch, ".json", {"tags": RAW_SCHEMAS["tags"],
                                                         "tag_map": RAW_SCHEMAS["tag_map"]})
    assert set(tables) == {"tags", "tag_map"}
    assert spark.sql("SELECT value FROM tags JOIN tag_map ON tagID = id").first()[0] == "dark"


def test_missing_column_fails_with_table_name(spark, scratch):
    spark.createDataFrame([(1, "x")], "movieID long, other string").write.parquet(f"{scratch}/genres.parquet")
    with pytest.raises(SchemaMismatch, match="genres"):
        read_table(spark, scratch, "genres")


def test_extra_columns_pass_through(spark, scratch):
    spark.createDataFrame([(1, "Drama", 7)], "movieID long, genre string, extra int").write.parquet(
        f"{scratch}/genres.parquet")
    assert read_table(spark, scratch, "genres").columns == ["movieID", "genre", "extra"]


def test_load_study_tables_registers_views(spark, data_root):
    profile = {r.table: r for r in quality.load_study_tables(spark, f"{data_root}/odd").collect()}
    assert set(profile) == set(RAW_SCHEMAS)
    assert spark.table("tag_map").columns == ["id", "value"]
    assert spark.table("tags").columns == ["movieID", "tagID", "tagWeight"]


def test_export_jsonl_reads_back_every_row(spark, data_root):
    d = f"{data_root}/odd"
    got = {r.table: (r.rows, r.columns) for r in exports.export_tables_jsonl(spark, d).collect()}
    for name in RAW_SCHEMAS:
        assert got[name] == (read_table(spark, d, name).count(), len(RAW_SCHEMAS[name].fields))


def test_fetch_loop_resumes_and_skips_answered_keys(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    plan = {r.title_key for r in lookups.title_fetch_plan(spark, d).collect()}
    assert plan

    def answer(key):
        # an invented service: a usable answer for every key
        return json.dumps({"imdbRating": "7.1", "Metascore": "61", "Response": "True"})

    first = lookups.fetch_title_scores_into(spark, d, f"{scratch}/cache", answer)
    assert {r.title_key for r in first.collect()} == plan
    second = lookups.fetch_title_scores_into(spark, d, f"{scratch}/cache", answer)
    assert second.count() == 0


def test_refresh_is_a_function_of_the_cache(spark, data_root):
    d = f"{data_root}/odd"
    a = rows_of_spark(lookups.refresh_title_scores(spark, d))
    b = rows_of_spark(lookups.refresh_title_scores(spark, d))
    assert_same_rows(a, b, label="rerun")
    assert len(a) == lookups.catalogue(spark, d).count()


def test_curated_tables_are_written(spark, data_root):
    d = f"{data_root}/odd"
    from scorelens.plans import catalogue as cat
    movies = cat.curated_movies(spark, d)
    assert movies.select("id").distinct().count() == movies.count()
    ids = movies.where(F.col("imdbID").isNotNull()).groupBy("imdbID").count()
    assert ids.where("count > 1").count() == 0
    kept = cat.curated_actors(spark, d)
    assert kept.where(F.col("actorName").contains("...")).count() == 0


def test_convert_tables_applies_transforms(spark, data_root, scratch):
    from scorelens.plans.catalogue import dedup_movies
    from scorelens.sources.text import convert_tables
    d = f"{data_root}/odd"
    movies = read_table(spark, d, "movies")
    paths = convert_tables({"movies": movies, "genres": read_table(spark, d, "genres")}, scratch, "parquet",
                           {"movies": dedup_movies})
    assert spark.read.parquet(paths["movies"]).count() == dedup_movies(movies).count()
    assert spark.read.parquet(paths["genres"]).count() == read_table(spark, d, "genres").count()


def test_ingest_raw_dump_sets_aside_broken_cast_lines(spark, scratch):
    from scorelens.plans.ingest import ingest_raw_dump
    raw = f"{scratch}/raw"
    os.makedirs(raw)
    # a made-up raw dump: one truncated cast name with a lone quote, a missing value, a column order of its own
    with open(f"{raw}/movie_actors.dat", "w", encoding="utf-8") as fh:
        fh.write("movieID\tactorName\tactorID\tranking\n1\tAnn Lee\tann\t1\n1\tAl \"Long...\tal\t2\n"
                 "2\tZoé\tzoe\t\n")
    with open(f"{raw}/tags.dat", "w", encoding="utf-8") as fh:
        fh.write("id\tvalue\n7\tdark\n")
    report = {r.table: (r.lines, r.rejected, r.rows) for r in ingest_raw_dump(spark, raw, f"{scratch}/out").collect()}
    assert report == {"actors": (3, 1, 2), "tag_map": (1, 0, 1)}
    actors = sorted(rows_of_spark(spark.read.parquet(f"{scratch}/out/actors.parquet")), key=lambda r: r[0])
    assert actors == [(1, "ann", "Ann Lee", 1), (2, "zoe", "Zoé", None)]


def test_default_fetchers_travel_by_value():
    # closures are pickled with their code, so Python workers need not import this package
    assert "<locals>" in lookups.unconfigured_fetcher().__qualname__
    assert "<locals>" in lookups.http_fetcher("http://localhost.invalid/").__qualname__
    body = json.loads(lookups.unconfigured_fetcher()("tt0000001"))
    assert "Error" in body


@pytest.mark.parametrize("body,usable", [
    ('{"a": "1"}', True), (' {"a": {"b": 2}} ', True), ("{}", True), ('{"Error": "limit"}', False), ('{"a": "1"} xyz', False),
    ("{'a': '1'}", False), ('{"a": "1"}, {"b": "2"}', False), ('[{"a": "1"}]', False), ("7", False), ("null", False), ("", False), (None, False)])
def test_only_one_whole_json_object_is_usable(spark, body, usable):
    from scorelens.operators.lookups import is_usable
    assert spark.createDataFrame([(body,)], "body string").select(is_usable("body")).first()[0] is usable


def test_jobs_share_the_lasting_cache(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    before = {r.title_key: r.failed for r in lookups.title_fetch_plan(spark, d).collect()}
    spark.conf.set(lookups.CACHE_SETTING, f"{scratch}/cache")
    try:
        assert lookups.fetch_title_scores(spark, d).count() == len(before)  # no service: every answer is an error
        assert {r.title_key: r.failed for r in lookups.title_fetch_plan(spark, d).collect()} == {k: n + 1 for k, n in before.items()}

        def answer(key):
            # an invented service: a usable answer for every key
            return json.dumps({"imdbRating": "7.1", "Metascore": "61"})

        lookups.fetch_title_scores_into(spark, d, f"{scratch}/cache", answer)
        assert lookups.title_fetch_plan(spark, d).count() == 0
        assert lookups.fetch_title_scores(spark, d).count() == 0
        assert lookups.refresh_title_scores(spark, d).where("source = 'lookup' AND imdbRating = 71").count() >= len(before)
    finally:
        spark.conf.unset(lookups.CACHE_SETTING)


def test_imported_tables_take_less_room_than_their_text(spark, scratch):
    from scorelens.plans.ingest import import_table_directory
    rows = spark.range(20_000).selectExpr("id % 700 AS userID", "id AS movieID", "double(1 + id % 5) AS rating", "timestamp_seconds(id * 7919) AS rated_at")
    write_tsv(rows, f"{scratch}/text/user_ratings.tsv")
    fields = {r.field: tuple(r)[2:] for r in import_table_directory(spark, f"{scratch}/text", f"{scratch}/json").collect()}
    assert fields == {"userID": (20_000, 20_000, 700), "movieID": (20_000, 20_000, 20_000), "rating": (20_000, 20_000, 5), "rated_at": (20_000, 20_000, 20_000)}
    text, json = (sum(p.stat().st_size for p in Path(f"{scratch}/{name}").rglob("part-*")) for name in ("text", "json"))
    assert json < text
