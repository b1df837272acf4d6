"""Profiles, targeting, request limits and serving against reference SQL."""

from __future__ import annotations

import pytest

from adpulse.plans import serving as P
from tests.conftest import assert_same, data_dir, duck

CASES = [
    ("user_label_profiles", P.USER_LABEL_PROFILES_SQL),
    ("page_label_profiles", P.PAGE_LABEL_PROFILES_SQL),
    ("ad_ctr_values", P.AD_CTR_VALUES_SQL),
    ("request_blacklist_users", P.REQUEST_BLACKLIST_USERS_SQL),
    ("load_profiles", P.PROFILE_TABLES_SQL),
    ("label_catalog", P.LABEL_CATALOG_SQL),
    ("score_ads", P.SCORED_ADS_SQL),
    ("best_ad_per_label", P.BEST_AD_PER_LABEL_SQL),
    ("unknown_profile_labels", P.UNKNOWN_PROFILE_LABELS_SQL),
    ("gate_requests", P.GATED_REQUESTS_SQL),
    ("limit_requests", P.LIMITED_REQUESTS_SQL),
    ("updated_request_blacklist", P.UPDATED_REQUEST_BLACKLIST_SQL),
    ("request_labels", P.REQUEST_LABELS_SQL),
    ("candidate_ads_compact", P.CANDIDATE_ADS_COMPACT_SQL),
    ("select_winner", P.SELECTED_WINNERS_SQL),
    ("serve_ads", P.SERVED_DECISIONS_SQL),
    ("request_status_daily", P.REQUEST_STATUS_DAILY_SQL),
    ("ad_impressions_daily", P.AD_IMPRESSIONS_DAILY_SQL),
    ("label_demand", P.LABEL_DEMAND_SQL),
    ("abusive_users_both_paths", P.ABUSIVE_USERS_BOTH_PATHS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql):
    base = data_dir(folder)
    assert_same(getattr(P, name)(spark, base), duck(base), sql)
