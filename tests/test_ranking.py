"""Distributed ranks and running totals against plain recomputations, with groups larger and smaller than a slice."""

import random

import pytest

from storelens.operators.ranking import rank_by, running_total


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    groups = [None, "a", "a", "a", "a", "a", "b", "c", "d", "d"]
    data = [(i, rng.choice(groups), rng.choice([None, 0, 0, 0, rng.randrange(40), rng.randrange(-5, 900)])) for i in range(700)]
    data += [(700, "single", 5), (701, "empty", None)]
    return spark.createDataFrame(data, "id int, g string, v int"), data


def plain_rank(data, grouped):
    better = lambda a, b: b is None and a is not None or None not in (a, b) and a > b
    return {i: 1 + sum(better(w, v) for _, h, w in data if not grouped or h == g) for i, g, v in data}


@pytest.mark.parametrize("slices", [1, 7, 300])
@pytest.mark.parametrize("grouped", [True, False])
def test_rank_matches_plain_rank(rows, slices, grouped):
    df, data = rows
    ranked = rank_by(df, "v", "rank", slices=slices, groups=["g"] if grouped else [])
    assert ranked.columns == ["id", "g", "v", "rank"]
    assert {r.id: r["rank"] for r in ranked.collect()} == plain_rank(data, grouped)


def test_running_totals_start_anew_in_each_group(rows):
    df, data = rows
    found = running_total(df, [df.id.asc()], weight=df.id.cast("long"), slices=9, groups=["g"]).collect()
    assert {r.id: r._before for r in found} == {i: sum(k for k, h, _ in data if h == g and k < i) for i, g, _ in data}
    assert {r._total for r in found} == {sum(i for i, _, _ in data)}


def test_no_rows(rows):
    assert rank_by(rows[0].limit(0), "v", "rank", groups=["g"]).count() == 0
