"""Laws the results keep: multiset splits, preserved totals and complete histograms."""

import math

from pyspark.sql import functions as F

from scorelens.plans import agreement, catalogue, gaps
from scorelens.sources.tables import read_table


def test_credit_split_is_a_multiset_partition(spark, odd_dir):
    actors = read_table(spark, odd_dir, "actors")
    kept, rejected = catalogue.split_credits(actors)
    assert kept.unionByName(rejected).exceptAll(actors).count() == 0
    assert actors.exceptAll(kept.unionByName(rejected)).count() == 0
    assert kept.where(F.col("actorName").contains("...")).count() == 0


def test_top_genres_and_folded_totals_keep_their_sums(spark, odd_dir):
    counts = gaps.polarizing_genre_counts(spark, odd_dir)
    top = gaps.top_genres_with_other(spark, odd_dir)
    assert top.agg(F.sum("Count")).first()[0] == (counts.agg(F.sum("Count")).first()[0] or 0)
    assert top.where(F.col("Genre") == "Other").count() == 1
    rated = gaps.genre_rated_counts(spark, odd_dir)
    folded = gaps.collapse_genre_totals(spark, odd_dir)
    assert folded.agg(F.sum("totalCount")).first()[0] == rated.agg(F.sum("count")).first()[0]


def test_histogram_counts_sum_to_rows(spark, odd_dir):
    hist = {r.pair: r.n for r in agreement.difference_histogram(spark, odd_dir).groupBy("pair")
            .agg(F.sum("count").alias("n")).collect()}
    stats = {r.pair: r.n for r in agreement.difference_stats(spark, odd_dir).collect()}
    for pair, n in stats.items():
        assert hist.get(pair, 0) == n
    assert hist["imdb_vs_metascore"] == gaps.score_gap(spark, odd_dir).count()


def test_catalogue_does_not_depend_on_row_order(spark, odd_dir, scratch):
    movies = read_table(spark, odd_dir, "movies")
    shuffled = movies.repartition(5).orderBy(F.rand(11))
    shuffled.write.parquet(f"{scratch}/movies.parquet")
    a = catalogue.catalogue(spark, odd_dir)
    b = catalogue.catalogue(spark, scratch)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_jsonl_export_reads_back_the_same_rows(spark, odd_dir, scratch):
    from scorelens.sources.text import read_jsonl, write_jsonl
    for name in ["movies", "user_ratings", "title_lookups", "locations"]:
        df = read_table(spark, odd_dir, name)
        write_jsonl(df, f"{scratch}/{name}")
        back = read_jsonl(spark, f"{scratch}/{name}", df.schema)
        assert df.exceptAll(back).count() == 0 and back.exceptAll(df).count() == 0, name


def test_tsv_round_trip_loses_nothing_but_empty_titles(spark, odd_dir):
    from scorelens.plans import exports
    back = exports.tsv_round_trip(spark, odd_dir)
    cat = catalogue.catalogue(spark, odd_dir).withColumn(
        "title", F.when(F.col("title") != "", F.col("title")))
    assert back.exceptAll(cat).count() == 0 and cat.exceptAll(back).count() == 0


def test_collaboration_circles_match_union_find(spark, odd_dir):
    from collections import Counter

    from scorelens.plans import people
    from tests.compare import duck
    rows = duck(odd_dir).execute(people.DUO_BASE_SQL).fetchall()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for r in rows:
        for p in (r[1], r[3]):
            if p is not None:
                parent.setdefault(p, p)
    for r in rows:
        if r[1] is not None and r[3] is not None:
            a, b = find(r[1]), find(r[3])
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {p: find(p) for p in parent}
    size = Counter(comp.values())
    got = {r.person_id: (r.component, r["size"]) for r in people.collaboration_components(spark, odd_dir).collect()}
    assert got == {p: (c, size[c]) for p, c in comp.items()}


def test_component_scores_match_union_find(spark, odd_dir):
    from collections import defaultdict

    from scorelens.plans import people
    from tests.compare import duck
    rows = duck(odd_dir).execute(people.DUO_BASE_SQL).fetchall()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for r in rows:
        for p in (r[1], r[3]):
            if p is not None:
                parent.setdefault(p, p)
    for r in rows:
        if r[1] is not None and r[3] is not None:
            a, b = find(r[1]), find(r[3])
            if a != b:
                parent[max(a, b)] = min(a, b)
    people_of, films_of = defaultdict(set), defaultdict(dict)
    for p in parent:
        people_of[find(p)].add(p)
    for r in rows:
        if r[1] is not None:
            films_of[find(r[1])][r[0]] = (r[7], r[6])
    got = {r.component: r for r in people.component_scores(spark, odd_dir).collect()}
    assert set(got) == set(people_of)
    for comp, members in people_of.items():
        films = films_of.get(comp, {})
        r = got[comp]
        assert r.people == len(members) and r.films == len(films)
        metas = [m for m, _ in films.values() if m is not None]
        assert (r.Metascore is None and not metas) or math.isclose(r.Metascore, sum(metas) / len(metas))
