"""The curve visits every cell by single steps; shards are even, gapless and narrow."""

from itertools import product

import numpy as np
import pytest

from cartwise.llm import shards


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_the_cube(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    place = shards.curve_index(cells, bits)
    assert sorted(place) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(1) == 1).all()


def test_shards_are_even_and_a_filter_skips_most(spark):
    rows = [(k % 700, f"site{k * 7 % 40:02d}", k * 13 % 1000) for k in range(1400)] + [(None, None, None)] * 41
    df = spark.createDataFrame(rows, "id int, site string, size int")
    out = shards.cut(shards.curve_places(df, ["site", "size"]), 16, ["curve_place", "id"]).collect()
    assert len(out) == len(rows)
    by_shard = {}
    for r in out:
        by_shard.setdefault(r.shard, []).append(r)
    assert sorted(by_shard) == list(range(16))
    assert {len(x) for x in by_shard.values()} <= {90, 91}
    assert all(sorted(r.slot for r in x) == list(range(len(x))) for x in by_shard.values())
    sizes = [[r.size for r in x if r.size is not None] for x in by_shard.values()]
    assert sum(min(x) <= 500 <= max(x) for x in sizes if x) <= 9


def test_strings_that_begin_alike_fall_into_ranges_of_their_own(spark):
    sites = [f"https://www.example.org/section/{k:03d}" for k in range(64)]
    df = spark.createDataFrame([(s,) for s in sites for _ in range(5)] + [(None,)], "site string")
    places = {r.site: r.curve_place for r in shards.curve_places(df, ["site"]).collect()}
    assert [places[s] for s in sites] == sorted(places[s] for s in sites)
    assert len({places[s] for s in sites}) == 1 << shards.BITS and places[None] == 0


def test_a_frequent_string_fills_its_ranges(spark):
    df = spark.createDataFrame([("b",)] * 90 + [("a",)] * 5 + [("c",)] * 5, "site string")
    assert shards._cuts_of_strings(df, "site", 4) == ["b", "b", "b"]
    assert shards._cuts_of_strings(df.where("false"), "site", 4) == []


def test_columns_with_names_of_steps_stay(spark):
    df = spark.createDataFrame([(k, f"r{k}", f"t{k}", f"a{k}") for k in range(9)], "id int, rank string, tie string, at string")
    out = shards.cut(df, 2, ["id"]).collect()
    assert [(r.id, r["rank"], r.tie, r["at"]) for r in sorted(out)] == [(k, f"r{k}", f"t{k}", f"a{k}") for k in range(9)]


def test_fewer_rows_than_shards(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id int, site string")
    for part, n in ((df, 2), (df.where("false"), 0)):
        out = shards.cut(shards.curve_places(part, ["site"]), 24, ["curve_place", "id"]).collect()
        assert len(out) == n and {r.slot for r in out} <= {0}
