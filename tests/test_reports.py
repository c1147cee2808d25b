"""Report semantics on small rows built here, including repeats and nulls."""

import datetime as dt

from logweave.plans import ads, news, search, shop

D = dt.date(2026, 3, 1)
NEWS = "date date, ts bigint, userid bigint, pageid bigint, section string, action string"


def hits(spark, rows):
    return spark.createDataFrame([(D, 0, u, p, s, a) for u, p, s, a in rows], NEWS)


def test_page_uv_counts_anonymous_viewers_as_one(spark):
    df = hits(spark, [(1, 7, "x", "view"), (1, 7, "x", "view"), (None, 7, "x", "view"), (None, 7, "x", "view")])
    assert [(r.pageid, r.uv) for r in news.page_uv(df).collect()] == [(7, 2)]
    assert [(r.pageid, r.pv) for r in news.page_pv(df).collect()] == [(7, 4)]


def test_bounce_rate_divides_users_by_registered_views(spark):
    df = hits(spark, [(1, 1, "x", "view"), (2, 1, "x", "view"), (2, 1, "x", "view"), (2, 1, "x", "view"),
                      (None, 1, "x", "view")])
    r = news.bounce_rate(df, D).first()
    assert (r.registered_views, r.bounced_users, r.rate) == (4, 1, 0.25)


def test_register_rate_can_exceed_one_and_ignores_other_action_spellings(spark):
    df = hits(spark, [(None, 1, "x", "view"), (None, 1, "x", "view"), (None, None, None, "register"),
                      (None, None, None, "register"), (None, None, None, "register"), (None, 1, "x", "VIEW"),
                      (None, 1, "x", "view ")])
    r = news.register_rate(df, D).first()
    assert (r.anonymous_views, r.registrations, r.rate) == (2, 3, 1.5)


def test_register_rate_of_an_empty_day_is_one_row(spark):
    r = news.register_rate(hits(spark, []), D).collect()
    assert [(x.anonymous_views, x.registrations, x.rate) for x in r] == [(0, 0, None)]


def test_daily_metrics_agree_with_the_single_day_reports(spark):
    df = hits(spark, [(1, 1, "a", "view"), (2, 2, "b", "view"), (2, 2, "b", "view"), (None, 3, None, "view"),
                      (None, None, None, "register")])
    m = news.daily_metrics(df).first()
    s = news.day_summary(df, D).first()
    assert (m.pv, m.uv, m.pages) == (4, 3, 3)
    assert (m.anonymous_views, m.registrations, m.register_rate) == (s.anonymous_views, s.registrations, s.register_rate)
    assert (m.registered_views, m.bounced_users, m.bounce_rate) == (3, 1, 0.33)


def test_daily_top_keywords_short_day_and_underscores(spark):
    rows = [("2026-03-01", "u1", "a_b", "beijing", "android", "1.0"),
            ("2026-03-02", "u1", "k1", "beijing", "android", "1.0"),
            ("2026-03-02", "u2", "k1", "beijing", "android", "1.0"),
            ("2026-03-02", "u3", "k2", "beijing", "android", "3.0")]
    df = spark.createDataFrame(rows, "date string, username string, keyword string, city string, platform string, "
                                     "version string")
    got = sorted((r.date, r.keyword, r.uv, r.position, r.day_total, r.day_rank)
                 for r in search.daily_top_keywords(df).collect())
    assert got == [("2026-03-01", "a_b", 1, 1, 1, 2), ("2026-03-02", "k1", 2, 1, 2, 1)]


def test_blacklist_filter_and_billable_counts(spark):
    clicks = spark.createDataFrame([("d", "u1", 1), ("d", "u1", 1), ("d", "U1", 1), ("d", None, 1), ("d", "u2", 1)],
                                   "date string, username string, ad_id bigint")
    listing = spark.createDataFrame([("u1", True), ("u1", False), ("u2", None)], "username string, blocked boolean")
    assert ads.blacklist_filter(clicks, listing).count() == 3
    r = ads.billable_ad_clicks_daily(clicks, listing).first()
    assert (r.billable, r.blocked) == (3, 2)
    assert ads.ad_clicks_with_flag(clicks.withColumn("ts", clicks.date), listing).count() == 7


def test_top_sales_rank_rows_not_products_and_nulls_last(spark):
    sales = spark.createDataFrame([("p", "c", 5), ("p", "c", 5), ("q", "c", None), ("r", "c", 1), ("s", "c", 9)],
                                  "product string, category string, revenue bigint")
    got = [(r.position, r.product, r.revenue) for r in shop.top_sales_by_category(sales).orderBy("position").collect()]
    assert got == [(1, "s", 9), (2, "p", 5), (3, "p", 5)]


def test_live_bounces_count_anonymous_as_one_visitor(spark):
    from logweave.streaming.news import batch_metric

    t = dt.datetime(2026, 3, 1, 12, 0, 1)
    rows = [(u, 1, "x", "view") for u in (1, 2, 2, 2, None)]
    hits = spark.createDataFrame([(D, t, u, p, s, a) for u, p, s, a in rows],
                                 "date date, ts timestamp, userid bigint, pageid bigint, section string, action string")
    assert [r.bounced for r in batch_metric(hits, "bounces").collect()] == [2]


def test_window_end_belongs_to_the_next_window(spark):
    from logweave.streaming.news import batch_metric

    start = dt.datetime(2026, 3, 1, 12, 0, 0)
    times = [start, start + dt.timedelta(seconds=4, milliseconds=999), start + dt.timedelta(seconds=5)]
    hits = spark.createDataFrame([(D, t, 1, 7, "x", "view") for t in times],
                                 "date date, ts timestamp, userid bigint, pageid bigint, section string, action string")
    got = sorted((r.window_start, r.window_end, r.pv) for r in batch_metric(hits, "page_pv").collect())
    assert got == [(start, start + dt.timedelta(seconds=5), 2),
                   (start + dt.timedelta(seconds=5), start + dt.timedelta(seconds=10), 1)]


def test_traffic_beyond_32_bits_ranks_as_a_number(spark):
    from logweave.plans.devices import device_traffic_top

    parsed = spark.createDataFrame([(1, "small", 0, 5), (2, "big", 2 ** 32, 0), (3, "mid", 2 ** 31 - 1, 9)],
                                   "ts bigint, device_id string, up_traffic bigint, down_traffic bigint")
    assert [r.device_id for r in device_traffic_top(parsed).orderBy("position").collect()] == ["big", "mid", "small"]
