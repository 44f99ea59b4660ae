"""The lasting store of service answers: any order of arrival gives the same cache and periods."""

import datetime
import itertools

from scorelens.plans.history import TitleStore, cached_answers, score_periods
from scorelens.sources.parts import GrowingTable

# Made-up answers of the score service.
ANSWERS = [("tt1", '{"imdbRating":"7.0","Metascore":"50"}', 1), ("tt1", '{"imdbRating":"7.0","Metascore":"50"}', 2), ("tt1", '{"imdbRating":"7.5"}', 5),
           ("tt1", '{"imdbRating":"7.0","Metascore":"50"}', 7), ("tt1", '{"Error":"busy"}', 9), ("tt2", None, 1), ("tt2", '{"Error":"x"}', 2), ("tt3", "{}", 4)]


def answers(spark, rows):
    start = datetime.datetime(2017, 3, 1)
    return spark.createDataFrame([(k, b, start + datetime.timedelta(days=t)) for k, b, t in rows], "title_key string, body string, fetched_at timestamp")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_late_answers_split_and_join_periods(spark, scratch):
    store = TitleStore(spark, f"file://{scratch}")
    store.add(answers(spark, [ANSWERS[0], ANSWERS[3]]))
    assert [(r.imdbRating, r.fetches, r.valid_to) for r in store.periods().collect()] == [(70, 2, None)]
    store.add(answers(spark, [ANSWERS[2]]))  # splits the period
    assert sorted((r.valid_from.day, r.imdbRating, r.Metascore, r.fetches) for r in store.periods().collect()) == [(2, 70, 50, 1), (6, 75, None, 1), (8, 70, 50, 1)]
    store.add(answers(spark, [("tt1", '{"plot":"x","imdbRating":"7.0","Metascore":"50"}', 5)]))  # a greater text at the same time joins it again
    assert [(r.imdbRating, r.fetches, r.valid_to) for r in store.periods().collect()] == [(70, 3, None)]


def test_order_and_repeats_of_batches_do_not_matter(spark, scratch):
    expected = rows(cached_answers(answers(spark, ANSWERS))), rows(score_periods(answers(spark, ANSWERS)).select("title_key", "imdbRating", "Metascore", "valid_from", "valid_to", "fetches"))
    for n, order in enumerate(([7, 6, 5, 4, 3, 2, 1, 0], [3, 0, 5, 2, 7, 1, 6, 4])):
        store = TitleStore(spark, f"file://{scratch}/{n}")
        for batch in itertools.batched(order, 3):
            assert store.add(answers(spark, [ANSWERS[i] for i in batch]))
        assert not store.add(answers(spark, ANSWERS))
        assert (rows(cached_answers(store.answers())), rows(store.periods())) == expected
        assert [tuple(r) for r in store.titles_to_ask(answers(spark, ANSWERS)).collect()] == [("tt2", 2)]


def test_growing_table_compacts_and_ignores_unfinished_parts(spark, scratch):
    table = GrowingTable(spark, f"file://{scratch}/t", "a int", lambda rows: rows.distinct(), most_parts=3)
    for n in range(6):
        table.add(spark.createDataFrame([(n,), (0,)], "a int"))
    assert len(table.parts()) <= 3 and {r.a for r in table.read().collect()} == set(range(6))
    spark.createDataFrame([(99,)], "a int").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"file://{scratch}/t/9999999999-part-x")
    assert 99 not in {r.a for r in table.read().collect()}
