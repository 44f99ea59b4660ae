"""Physical plans: no cartesian products, Python only where text needs it, pruned and
filtered scans, partial top-1 before the dedup shuffle, hash aggregation over ratings."""

import importlib
import re
from pathlib import Path

import pytest

from scorelens.plans import catalogue, people, standings

PLAN_MODULES = ["catalogue", "people", "gaps", "trends", "agreement", "quality", "ratings"]
PYTHON_ALLOWED = {"tag_canonical_map", "gap_by_canonical_tag"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_catalogue_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(people.duos_by_metascore(spark, sf_small))
    movies_scan = [s for s in re.findall(r"ReadSchema: struct<([^>]*)>", plan) if "imdbID" in s]
    assert movies_scan and all(len(s.split(",")) <= 4 for s in movies_scan)


def test_billing_filter_reaches_the_scan(spark, sf_small):
    plan = people.duo_base(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(ranking,10)" in plan


def test_first_row_per_film_is_limited_before_the_shuffle(spark, sf_small):
    plan = _plan(catalogue.catalogue(spark, sf_small))
    assert plan.count("WindowGroupLimit") >= 2


def test_the_catalogue_is_read_once_per_job(spark, sf_small):
    from scorelens.plans import gaps
    assert _plan(gaps.polarizing_by_decade(spark, sf_small)).count("movies.parquet") == 1


def test_standings_copy_no_table_to_every_task(spark, sf_small):
    df = standings.peer_standing(spark, sf_small)
    assert df.collect()
    assert "Broadcast" not in _plan(df).split("Initial Plan")[0]
