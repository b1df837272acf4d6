"""Hand-made ad selection and trend cases."""

from __future__ import annotations

from adpulse.operators import targeting as T
from adpulse.operators import trends as Tr


def _catalog(spark):
    # Made-up catalog: ad, label, price, CTR (None = no CTR).
    ads = [(1, "car", 11.0, 0.5), (2, "car", 44.0, 0.0625), (3, "book", 22.0, 0.25),
           (4, None, 80.0, 0.125), (5, "toy", 99.0, None)]
    names = {"car": 1, "book": 2, "toy": 3}
    ad_df = spark.createDataFrame([(a, f"ad{a}", f"ad{a}.example", p) for a, _, p, _ in ads],
                                  "id bigint, name string, url string, price double")
    links = spark.createDataFrame([(a, names[label]) for a, label, _, _ in ads if label],
                                  "advertisement_id bigint, label_id bigint")
    label_names = spark.createDataFrame([(i, n) for n, i in names.items()], "id bigint, name string")
    ctr = spark.createDataFrame([(a, c) for a, _, _, c in ads if c is not None],
                                "ad_id bigint, ctr double")
    catalog = T.label_catalog(ad_df, links, label_names)
    return catalog, T.score_ads(ad_df, ctr)


def test_winners(spark):
    catalog, scored = _catalog(spark)
    best = T.best_ad_per_label(catalog, scored)
    requests = spark.createDataFrame(
        [(1, "u_car", "p_car"), (2, "u_book", "p_car"), (3, "u_none", "p_none"),
         (4, "u_Car", "p_none"), (5, "u_toy", "p_none")],
        "request_id bigint, userid string, page string")
    users = spark.createDataFrame([("u_car", "car"), ("u_book", "book"), ("u_Car", "Car"),
                                   ("u_toy", "toy")], "userid string, label string")
    pages = spark.createDataFrame([("p_car", "car")], "page string, label string")
    got = {r.request_id: (r.status, r.ad_id) for r in
           T.select_winner(T.request_labels(requests, users, pages), best).collect()}
    assert got == {1: ("ok", 1), 2: ("ok", 1), 3: ("ok", 4),
                   4: ("no_candidate", None), 5: ("no_candidate", None)}


def test_candidates_without_expanding_the_catalog(spark):
    catalog, scored = _catalog(spark)
    labels = spark.createDataFrame([(1, ["car"]), (2, ["book", "car"]), (3, [])],
                                   "request_id bigint, labels array<string>")
    cands = {(r.request_id, r.ad_id) for r in T.labelled_candidates(labels, catalog).collect()}
    assert cands == {(1, 1), (1, 2), (2, 1), (2, 2), (2, 3)}
    assert [r.request_id for r in T.catalog_wide_requests(labels).collect()] == [3]
    ranks = {(r.request_id, r.ad_id): r.rank for r in T.rank_scored(
        T.labelled_candidates(labels, catalog), scored).collect()}
    assert ranks == {(1, 1): 1, (1, 2): 2, (2, 1): 1, (2, 3): 2, (2, 2): 3}


def test_shared_labels_give_one_candidate_without_gathering_pairs(spark):
    # Made-up ads and requests with several labels in common; one request is repeated.
    catalog = spark.createDataFrame([(1, "a "), (1, "b"), (1, "c"), (1, "a"), (2, "c"), (2, "B"), (3, None), (4, "b")],
                                    "ad_id bigint, label string")
    labels = spark.createDataFrame([(1, ["a", "b", "c"]), (2, ["b", "c"]), (3, []), (4, ["B"]), (5, ["a"]), (5, ["b", "a"])],
                                   "request_id bigint, labels array<string>")
    pairs = T.labelled_candidates(labels, catalog)
    assert sorted(map(tuple, pairs.collect())) == [(1, 1), (1, 2), (1, 4), (2, 1), (2, 2), (2, 4), (4, 2), (5, 1), (5, 4)]
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan[:plan.index("Join")]


def test_trend_cases(spark):
    def ms(h, m, s, day=0):
        return 1_772_409_600_000 + day * 86_400_000 + ((h * 60 + m) * 60 + s) * 1000

    def series(rows, start, end, time_col="arrival_ms"):
        df = spark.createDataFrame(rows, "adid string, ts_ms bigint, arrival_ms bigint")
        out = Tr.trend_series(df, start, end, time_col).collect()
        return [(x.hm, x.clicks) for x in out[0].series] if out else []

    at = [ms(10, 0, 29), ms(10, 0, 30), ms(10, 0, 59), ms(10, 2, 29), ms(10, 2, 30)]
    end = ms(10, 2, 30)
    assert series([("a", t, t) for t in at], end - 120_000, end) == [("10:00", 2), ("10:02", 1)]
    night = [ms(23, 59, 30), ms(0, 0, 10, day=1)]
    end = ms(0, 1, 0, day=1)
    assert series([("a", t, t) for t in night], end - 120_000, end) == [("00:00", 1), ("23:59", 1)]
    late = [("a", ms(9, 0, 0), ms(10, 2, 0))]
    end = ms(10, 2, 30)
    assert series(late, end - 120_000, end) == [("09:00", 1)]


def test_no_scored_ad_gives_no_candidate(spark):
    catalog = spark.createDataFrame([(1, "x", None, "u", 1.0)], "ad_id bigint, label string, name string, url string, price double")
    scored = spark.createDataFrame([], "ad_id bigint, score double")
    labels = spark.createDataFrame([(7, []), (8, ["x"])], "request_id bigint, labels array<string>")
    got = T.select_winner(labels, T.best_ad_per_label(catalog, scored)).collect()
    assert {(r.request_id, r.status, r.ad_id) for r in got} == {(7, "no_candidate", None), (8, "no_candidate", None)}


def test_ten_best_ads_per_request(spark):
    ads = [(i, "xy"[i % 2], None, f"u{i}", 1.0) for i in range(1, 41)] + [(1, "y ", None, "u1", 1.0)]
    catalog = spark.createDataFrame(ads, "ad_id bigint, label string, name string, url string, price double")
    scored = spark.createDataFrame([(i, float(i // 3)) for i in range(1, 40)], "ad_id bigint, score double")
    wanted = {7: [], 8: ["x"], 9: ["x", "y"], 10: ["unknown"]}
    got = T.top_ads_per_request(spark.createDataFrame(list(wanted.items()), "request_id bigint, labels array<string>"),
                                catalog, scored).collect()
    for request, labels in wanted.items():
        fit = {i for i, label, *_ in ads if i < 40 and (not labels or label.rstrip() in labels)}
        best = sorted(fit, key=lambda i: (-(i // 3), i))[:10]
        assert [r.ad_id for r in sorted(got, key=lambda r: r.rank) if r.request_id == request] == best


def test_ten_best_ads_are_shuffled_to_their_request_once(spark):
    catalog = spark.createDataFrame([(1, "x", "u1")], "ad_id bigint, label string, url string")
    scored = spark.createDataFrame([(1, 1.0)], "ad_id bigint, score double")
    labels = spark.createDataFrame([(7, ["x"])], "request_id bigint, labels array<string>")
    plan = T.top_ads_per_request(labels, catalog, scored)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(request_id") == 1
