"""Recipe bundles against all subsets of small carts, and visits that stay open over midnight."""

import datetime as dt
import itertools
import math
import random
from collections import Counter

import pytest

from larder.plans.clicklog.bundles import frequent_bundles
from larder.plans.clicklog.load import peak_open


@pytest.mark.parametrize("one_in", [10, 1000])
def test_bundles_equal_all_subsets(spark, one_in):
    pick = random.Random(3)
    carts = [pick.sample("abcdefgh", pick.choice([1, 2, 3, 5])) for _ in range(60)] + [["x", "y", "z"]] * 3 + [["x", "é"]] * 2
    subsets = Counter(s for c in carts for n in range(1, 6) for s in itertools.combinations(sorted(c), n))
    needed = max(3, math.ceil(len(carts) / one_in))
    expected = {
        s: (n, n / len(carts), n / len(carts) / math.prod(subsets[(i,)] / len(carts) for i in s))
        for s, n in subsets.items()
        if len(s) > 1 and n >= needed
    }
    found = frequent_bundles(spark.createDataFrame([(c,) for c in carts], "recipes array<string>"), one_in).collect()
    assert len(found) == len(expected)
    for recipes, *figures in found:
        assert figures == pytest.approx(expected[tuple(recipes)])


def test_no_carts(spark):
    assert frequent_bundles(spark.createDataFrame([], "recipes array<string>")).count() == 0


def test_visits_open_over_midnight(spark):
    def at(day, hour, minute=0, micro=0):
        return dt.datetime(2026, 3, day, hour, minute, 0, micro)

    visits = [
        (at(1, 23, 50), at(2, 0, 10)),
        (at(1, 23, 55), at(3, 0, 0)),
        (at(2, 0, 10), at(2, 0, 10)),
        (at(2, 0, 10, 1), at(2, 0, 20)),
        (at(2, 9), at(2, 10)),
        (at(2, 10), at(2, 11)),
    ]
    found = peak_open(spark.createDataFrame(visits, "start_ts timestamp_ntz, end_ts timestamp_ntz")).orderBy("event_day").collect()
    assert [tuple(r) for r in found] == [
        (dt.date(2026, 3, 1), 2, 2, at(1, 23, 55)),
        (dt.date(2026, 3, 2), 6, 3, at(2, 0, 10)),
        (dt.date(2026, 3, 3), 1, 1, at(3, 0)),
    ]
