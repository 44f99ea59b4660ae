"""Exports: JSON Lines copies of the raw tables, the catalogue as tab-separated
text, and the whole score study written as the report's result folders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.plans import gaps, people, trends
from scorelens.plans.catalogue import CATALOGUE_CTE_SQL, catalogue, credits
from scorelens.schemas import CATALOGUE_SCHEMA, RAW_SCHEMAS, STUDY_TABLES
from scorelens.session import run_concurrently, run_dir
from scorelens.sources.tables import read_table
from scorelens.sources.text import convert_tables, read_delimited, register_directory, table_files, write_jsonl, write_tsv


def export_tables_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every raw table as JSON Lines (nulls kept) and report the records written.

    The counts are the lines read back from the written folders (one record per line).
    """
    out = run_dir(spark, "jsonl")
    tables = {name: read_table(spark, data_dir, name) for name in STUDY_TABLES}
    run_concurrently([lambda n=n, df=df: write_jsonl(df, f"{out}/{n}") for n, df in tables.items()])
    parts = []
    for name, df in tables.items():
        back = spark.read.text(f"{out}/{name}")
        parts.append(back.agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table"), "rows", F.lit(len(df.columns)).alias("columns")))
    return reduce(DataFrame.unionByName, parts)


def _fingerprint(table: str, df: DataFrame, loaded: bool) -> DataFrame:
    """(table, loaded, rows, total): the row count and an order-free checksum of all values."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)")).alias("total")).select(
        F.lit(table).alias("table"), F.lit(loaded).alias("loaded"), "rows", "total")


def convert_directory_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the folder's study tables to a directory of JSON Lines tables and load that directory.

    The tables are found by listing the folder, and the loaded ones are registered as
    views under their names. Per table: its rows, the rows read back, and whether
    all values came back unchanged.
    """
    found = [n for n in table_files(spark, data_dir, ".parquet", "", {}) if n in RAW_SCHEMAS]
    tables = {n: read_table(spark, data_dir, n) for n in found}
    out = run_dir(spark, "converted")
    convert_tables({f"{n}.json": df for n, df in tables.items()}, out)
    back = register_directory(spark, out, ".json", {n: df.schema for n, df in tables.items()}, "", {})
    prints = reduce(DataFrame.unionByName, [_fingerprint(n, df, loaded) for loaded, side in ((False, tables), (True, back))
                                            for n, df in side.items()])

    def of(column: str, loaded: bool):
        return F.max(F.when(F.col("loaded") == loaded, F.col(column)))

    return prints.groupBy("table").agg(
        of("rows", False).alias("rows"), of("rows", True).alias("rows_back"),
        (of("rows", False).eqNullSafe(of("rows", True)) & of("total", False).eqNullSafe(of("total", True))).alias("unchanged"))


def tsv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalogue as tab-separated text and read it back with its declared schema."""
    path = f"{run_dir(spark, 'tsv')}/catalogue"
    write_tsv(catalogue(spark, data_dir), path)
    return read_delimited(spark, path, CATALOGUE_SCHEMA)


WRITTEN_RESULTS = ["yearly_coverage", "yearly_trends", "genre_scores", "genre_rated_counts", "duos_by_metascore",
                   "duos_by_imdb", "duos_by_tomatometer", "duos_by_audience", "score_gap", "polarizing_tags",
                   "polarizing_tag_counts", "polarizing_genre_counts"]
RETURNED_RESULTS = ["directors_by_metascore", "directors_by_imdb", "directors_by_tomatometer",
                    "directors_by_audience"]


def study_results(catalogue_df: DataFrame, credits_df: DataFrame, directors: DataFrame, genres: DataFrame,
                  tags: DataFrame, tag_map: DataFrame, duo_base_df: DataFrame, gap_df: DataFrame) -> dict[str, DataFrame]:
    """The sixteen result sets of the score study, from shared inputs, each in its result order."""
    polar = gaps.polarizing_from(gap_df)
    polar_tags = gaps.polarizing_tags_from(polar, tags, tag_map)
    return {
        "yearly_coverage": trends.yearly_coverage_from(catalogue_df).orderBy("Year"),
        "yearly_trends": trends.yearly_trends_from(catalogue_df).orderBy("Year"),
        "genre_scores": trends.genre_scores_from(catalogue_df, genres),
        "genre_rated_counts": gaps.genre_rated_counts_from(catalogue_df, genres),
        "duos_by_metascore": people.duos_board_from(duo_base_df, "metascore"),
        "duos_by_imdb": people.duos_board_from(duo_base_df, "imdb"),
        "duos_by_tomatometer": people.duos_board_from(duo_base_df, "tomatometer"),
        "duos_by_audience": people.duos_board_from(duo_base_df, "audience"),
        "score_gap": gap_df.orderBy(F.col("gap").desc()),
        "polarizing_tags": polar_tags,
        "polarizing_tag_counts": gaps.polarizing_tag_counts_from(polar_tags).orderBy(F.col("count").desc()),
        "polarizing_genre_counts": gaps.polarizing_genre_counts_from(polar, genres).orderBy(F.col("Count").desc()),
        "directors_by_metascore": people.directors_board_from(catalogue_df, directors, "metascore"),
        "directors_by_imdb": people.directors_board_from(catalogue_df, directors, "imdb"),
        "directors_by_tomatometer": people.directors_board_from(catalogue_df, directors, "tomatometer"),
        "directors_by_audience": people.directors_board_from(catalogue_df, directors, "audience"),
    }


def score_study_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole score study; write twelve results as tab-separated folders.

    The catalogue, the duo base and the score gaps are written once as Parquet
    in the run folder and every result reads them from there. Row counts of
    written results are read back from their folders.
    """
    out = run_dir(spark, "score_study")
    catalogue(spark, data_dir).write.parquet(f"{out}/_shared/catalogue")
    cat = spark.read.schema(CATALOGUE_SCHEMA).parquet(f"{out}/_shared/catalogue")
    creds = credits(spark, data_dir)
    directors = read_table(spark, data_dir, "directors")
    run_concurrently([
        lambda: people.duo_base_from(cat, creds, directors).write.parquet(f"{out}/_shared/duo_base"),
        lambda: gaps.score_gap_from(cat).write.parquet(f"{out}/_shared/score_gap")])
    results = study_results(cat, creds, directors, read_table(spark, data_dir, "genres"),
                            read_table(spark, data_dir, "tags"), read_table(spark, data_dir, "tag_map"),
                            spark.read.parquet(f"{out}/_shared/duo_base"),
                            spark.read.parquet(f"{out}/_shared/score_gap"))
    run_concurrently([lambda n=n: write_tsv(results[n], f"{out}/{n}") for n in WRITTEN_RESULTS])
    parts = []
    for name in WRITTEN_RESULTS:
        back = read_delimited(spark, f"{out}/{name}", results[name].schema)
        parts.append(back.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("name"), "rows", F.lit(True).alias("written")))
    for name in RETURNED_RESULTS:
        parts.append(results[name].agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("name"), "rows", F.lit(False).alias("written")))
    return reduce(DataFrame.unionByName, parts)


EXPORT_TABLES_JSONL_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS \"table\", count(*) AS rows, {len(RAW_SCHEMAS[t].fields)} AS columns FROM {t}"
    for t in STUDY_TABLES)

CONVERT_DIRECTORY_JSONL_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS \"table\", count(*) AS rows, count(*) AS rows_back, true AS unchanged FROM {t}" for t in RAW_SCHEMAS)

TSV_ROUND_TRIP_SQL = f"""WITH {CATALOGUE_CTE_SQL}
SELECT {", ".join("nullif(title, '') AS title" if f.name == "title" else f.name for f in CATALOGUE_SCHEMA.fields)}
FROM catalogue"""


def _study_exports_sql() -> str:
    parts = []
    for name in WRITTEN_RESULTS + RETURNED_RESULTS:
        module = next(m for m in (gaps, people, trends) if hasattr(m, f"{name.upper()}_SQL"))
        sql = getattr(module, f"{name.upper()}_SQL")
        written = "true" if name in WRITTEN_RESULTS else "false"
        parts.append(f"SELECT '{name}' AS name, (SELECT count(*) FROM ({sql})) AS rows, {written} AS written")
    return "\nUNION ALL ".join(parts)


SCORE_STUDY_EXPORTS_SQL = _study_exports_sql()
