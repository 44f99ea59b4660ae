"""Films listed twice: similar casts against all pairs of made-up sets, and merging a second time."""

import random

import pytest

from scorelens.operators.itemsets import similar_sets


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_similar_sets_equal_comparing_all_pairs(spark, percent):
    draw = random.Random(percent)
    sets = {}
    for n in range(150):
        items = set(draw.sample(range(40), draw.randint(1, 20))) if n % 3 == 0 else set(sets[n - 1])
        sets[n] = items ^ {draw.randrange(40)} if n % 3 == 1 else items
    rows = [(n, f"i{i}") for n, items in sets.items() for i in items for _ in range(1 + i % 2)] + [(None, "i1"), (3, None)]
    got = similar_sets(spark.createDataFrame(rows, "g int, item string"), "g", "item", percent, 4).collect()
    expected = {(a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a in sets for b in sets
                if a < b and min(len(sets[a]), len(sets[b])) >= 4 and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])}
    assert len(got) == len(expected) > 20 and set(map(tuple, got)) == expected


def test_sets_are_compared_by_short_numbers(spark, monkeypatch):
    """Whole sets are shuffled with each of their rarest items, which long names make many times larger."""
    from scorelens.operators import itemsets
    met, join = [], itemsets.join_in_parts
    monkeypatch.setattr(itemsets, "join_in_parts", lambda left, right, key: met.extend((left, right)) or join(left, right, key))
    rows = [(g, f"a very long name of item {i}") for g in (1, 2) for i in range(5)]
    assert [tuple(r) for r in similar_sets(spark.createDataFrame(rows, "g int, item string"), "g", "item", 80).collect()] == [(1, 2, 5, 5)]
    assert met and not any("string" in side.schema.simpleString() for side in met)
