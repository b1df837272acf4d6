"""Searches answered with ads, against reference SQL."""

from __future__ import annotations

import pytest

from adpulse.plans import ad_search
from tests.conftest import assert_same, data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, folder):
    base = data_dir(folder)
    assert_same(ad_search.search_ads(spark, base), duck(base), ad_search.SEARCHED_ADS_SQL)


def test_terms_of_names_and_labels(spark):
    catalog = spark.createDataFrame([(1, "Red-Shoes 7", "运动"), (1, "Red-Shoes 7", None), (2, None, "shoes")],
                                    "ad_id long, name string, label string")
    assert {tuple(r) for r in ad_search.ad_terms(catalog).collect()} == {
        ("red", 1), ("shoes", 1), ("7", 1), ("red-shoes", 1), ("运动", 1), ("shoes", 2)}
