"""Searches answered from the inverted index equal searches of the sale table."""

from __future__ import annotations

import pytest

from shoplens.plans import search, search_index
from shoplens.sources.warehouse import read_sale_day

DAY = "2025-03-10"


def ranks(df):
    return sorted(df.select("dt", "user_id", "sku_id", "score", "rank").collect(), key=lambda row: row.rank)


@pytest.fixture(scope="module")
def index(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("index"))
    search_index.sale_search_index(spark, sf001, folder)
    return folder


@pytest.mark.parametrize("keyword", ["防水", "防水 手机", "", "nosuchword", "水水"])
def test_ranks_equal_those_of_the_sale_table(spark, sf001, index, keyword):
    found = ranks(search_index.indexed_rank(spark, index, DAY, keyword))
    assert found == ranks(search.sale_relevance_rank(spark, sf001, DAY, keyword))
    assert found or keyword != "防水"


def test_search_pushes_its_tokens_to_the_scan(spark, index):
    entries = search_index.read_index(spark, index).where("token in ('防', '水')")
    assert "In(token" in entries._jdf.queryExecution().executedPlan().toString()


def test_a_day_indexed_again_leaves_one_copy_and_no_rows_that_are_gone(spark, sf001, tmp_path):
    folder = str(tmp_path)
    before = search_index.sale_search_index(spark, sf001, folder).count()
    search_index.index_sale_day(spark, sf001, folder, DAY)
    assert search_index.read_index(spark, folder).count() == before
    other_days = search_index.read_index(spark, folder).where(f"dt != '{DAY}'").count()
    search_index.index_sales(read_sale_day(spark, sf001, DAY).limit(0), folder, DAY)
    assert search_index.read_index(spark, folder).count() == other_days < before
    assert search_index.indexed_rank(spark, folder, DAY).count() == 0
