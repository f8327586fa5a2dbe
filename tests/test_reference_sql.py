"""Every analysis equals its DuckDB reference query on real and odd tables."""

import os

import pytest

from cartwise import jobs
from cartwise.plans import (
    baskets,
)
from helpers import data_dir, duck, duck_rows, rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request, spark):
    from cartwise.sources import load_shop_tables

    folder = os.path.join(data_dir(), request.param)
    return load_shop_tables(spark, folder), duck(folder)


@pytest.mark.parametrize("name", sorted(jobs.ANALYSIS_SQL))
def test_analysis_matches_reference(scale, name):
    tables, con = scale
    df = jobs.ANALYSES[name](tables)
    assert df.columns == con.sql(jobs.ANALYSIS_SQL[name]).columns
    assert rows_of(df) == duck_rows(con, jobs.ANALYSIS_SQL[name])


def test_every_analysis_has_reference_sql():
    assert set(jobs.ANALYSIS_SQL) == set(jobs.ANALYSES)
