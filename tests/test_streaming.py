"""Streams run in two parts with a restart between them equal one batch computation.

Input rows here are made up for the tests: bus messages carrying news hits,
document text and click rows, written as Parquet part files that arrive in
two steps.
"""

import datetime as dt
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from logweave.jobs import live
from logweave.functions.text import fields
from logweave.sources.news_feed import BUS_RECORD_SCHEMA, parse_messages
from logweave.streaming import ads as live_ads
from logweave.streaming import shop as live_shop
from logweave.streaming.sources import stream_table

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _bus_rows(start_offset, hits):
    rows = []
    for i, (ms, user, page, action) in enumerate(hits):
        text = f"2026-03-01 {ms} {user} {page} tech {action}".encode()
        rows.append((None, text, "site-hits", 0, start_offset + i, T0 + dt.timedelta(seconds=i), 0))
    return rows


def _append(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_live_news_metrics_resume_after_restart(spark):
    base = 1772366400000  # 2026-03-01 12:00:00 UTC in epoch ms
    part1 = _bus_rows(0, [(base, 1, 10, "view"), (base + 1000, 1, 10, "view"), (base + 4999, "null", 10, "view"),
                          (base + 5000, 2, 11, "view"), (base + 100, "null", "null", "register")])
    part2 = _bus_rows(5, [(base + 2000, 3, 10, "view"), (base - 86_400_000, 4, 12, "view"), (base + 6000, 2, 11, "VIEW")])
    part2.append(part1[0])  # the first message delivered again
    tables = tempfile.mkdtemp(prefix="bus-")
    folder = os.path.join(tables, "news_feed.parquet")
    out = tempfile.mkdtemp(prefix="live-")
    _append(spark, part1, BUS_RECORD_SCHEMA, folder)
    live.news_live_report(spark, tables, out_dir=out)
    _append(spark, part2, BUS_RECORD_SCHEMA, folder)
    resumed = live.news_live_report(spark, tables, out_dir=out)

    hits = parse_messages(spark.read.parquet(folder))
    views = hits.where("action = 'view'")
    w = F.window("ts", "5 seconds")
    expected_pv = {(r.w.start, str(r.pageid)): r.pv for r in
                   views.where("pageid is not null").groupBy(w.alias("w"), "pageid").agg(F.count("*").alias("pv")).collect()}
    got_pv = {(r.window_start, r.item): r.value for r in resumed.where("metric = 'page_pv'").collect()}
    assert got_pv == expected_pv
    assert got_pv[(dt.datetime(2026, 3, 1, 12, 0, 0), "10")] == 4
    assert got_pv[(dt.datetime(2026, 2, 28, 12, 0, 0), "12")] == 1  # a day late, still counted
    uv = {(r.window_start, r.item): r.value for r in resumed.where("metric = 'page_uv'").collect()}
    assert uv[(dt.datetime(2026, 3, 1, 12, 0, 0), "10")] == 3
    bounces = {r.window_start: r.value for r in resumed.where("metric = 'bounces'").collect()}
    assert bounces[dt.datetime(2026, 3, 1, 12, 0, 0)] == 2
    regs = resumed.where("metric = 'registrations'").collect()
    assert [(r.window_start, r.value) for r in regs] == [(dt.datetime(2026, 3, 1, 12, 0, 0), 1)]
    landed = live.news_feed_ingest(spark, tables, out_dir=out)
    assert landed.count() == 8


def test_a_report_reads_landed_hits_once_and_keeps_apart_from_single_metrics(spark, monkeypatch):
    from logweave.streaming import news

    reads, landed = [], news.landed_hits
    monkeypatch.setattr(news, "landed_hits", lambda *args, **kw: reads.append(args) or landed(*args, **kw))
    base = 1772366400000
    tables, out = tempfile.mkdtemp(prefix="bus-"), tempfile.mkdtemp(prefix="live-")
    folder = os.path.join(tables, "news_feed.parquet")
    views = [(base, "null", 10, "view"), (base, 1, "null", "view"), (base, 1, 10, "view")]
    for arrived in range(3):
        _append(spark, _bus_rows(2 * arrived, views), BUS_RECORD_SCHEMA, folder)  # offsets 2 and 4 come twice
        reads.clear()
        report = live.news_live_report(spark, tables, out_dir=out)
        assert len(reads) == 1
        got = {(r.metric, r.item): r.value for r in report.collect()}
        alone = live.live_page_pv(spark, tables, out_dir=out).collect() if arrived != 1 else []
    assert got == {("page_pv", "10"): 4, ("page_uv", "10"): 2, ("bounces", None): 1, ("section_pv", "tech"): 7}
    assert [(r.pageid, r.pv) for r in alone] == [(10, 4)]


def test_hot_products_rank_each_window(spark):
    schema = "ts timestamp, username string, product string, category string"
    rows = [(T0, "u", "p1", "c"), (T0, "u", "p1", "c"), (T0, "u", "p2", "c"), (T0, "u", "p3", "c"),
            (T0, "u", "p4", "c"), (T0, "u", "p4", "c"), (T0, "u", "mobile_phone", "c_x"), (T0, "u", "p9", None)]
    tables = tempfile.mkdtemp(prefix="hits-")
    _append(spark, rows, schema, os.path.join(tables, "product_hits.parquet"))
    out = tempfile.mkdtemp(prefix="hot-")
    top = live_shop.hot_products(spark, stream_table(spark, tables, "product_hits"), out)
    windows = {r.window_start for r in top.collect()}
    assert len(windows) == 6
    one = sorted((r.category, r.position, r.product, r.clicks) for r in top.collect() if r.window_start == T0)
    assert one == [("c", 1, "p1", 2), ("c", 2, "p4", 2), ("c", 3, "p2", 1), ("c_x", 1, "mobile_phone", 1)]


def test_stream_blacklist_filter_passes_unlisted_and_unflagged(spark):
    schema = "ts timestamp, date string, username string, ad_id bigint"
    rows = [(T0, "2026-03-01", "u1", 1), (T0, "2026-03-01", "u2", 1), (T0, "2026-03-01", "u3", 1),
            (T0, "2026-03-01", None, 1), (T0, "2026-03-01", "u3", 1)]
    tables = tempfile.mkdtemp(prefix="ads-")
    _append(spark, rows, schema, os.path.join(tables, "ad_clicks.parquet"))
    listing = spark.createDataFrame([("u1", True), ("u1", False), ("u2", False)], "username string, blocked boolean")
    out = tempfile.mkdtemp(prefix="billable-")
    passed = live_ads.filter_clicks_stream(spark, stream_table(spark, tables, "ad_clicks"), listing, out)
    assert sorted(r.username or "" for r in passed.collect()) == ["", "u2", "u3", "u3"]


def test_closed_windows_drop_rows_behind_the_watermark(spark):
    schema = "ts timestamp, username string, product string, category string"
    tables = tempfile.mkdtemp(prefix="closed-")
    folder = os.path.join(tables, "product_hits.parquet")
    out = tempfile.mkdtemp(prefix="closed-out-")
    late = T0 - dt.timedelta(hours=1)
    _append(spark, [(T0, "u", "p1", "c"), (T0 + dt.timedelta(seconds=5), "u", "p2", "c")], schema, folder)
    first = live_shop.hot_products(spark, stream_table(spark, tables, "product_hits"), out, lateness="10 seconds")
    assert first.count() == 0  # windows are still open
    _append(spark, [(T0 + dt.timedelta(minutes=10), "u", "p3", "c"), (late, "u", "p9", "c")], schema, folder)
    second = live_shop.hot_products(spark, stream_table(spark, tables, "product_hits"), out, lateness="10 seconds")
    rows = second.collect()
    assert {r.product for r in rows} == {"p1", "p2"}  # the late click is dropped, the newest window still open
    w0 = sorted((r.position, r.product) for r in rows if r.window_start == T0)
    assert w0 == [(1, "p1"), (2, "p2")]


def test_long_running_news_job_and_batch_form_agree(spark):
    from logweave.streaming import news as live_news

    base = 1772366400000  # 2026-03-01 12:00:00 UTC in epoch ms
    rows = _bus_rows(0, [(base, 1, 10, "view"), (base + 1000, 2, 10, "view"), (base + 7000, "null", 11, "view"),
                         (base + 100, "null", "null", "register")])
    tables = tempfile.mkdtemp(prefix="bus-live-")
    folder = os.path.join(tables, "news_feed.parquet")
    _append(spark, rows, BUS_RECORD_SCHEMA, folder)
    out = tempfile.mkdtemp(prefix="live-run-")
    queries = live_news.start_live_news(spark, stream_table(spark, tables, "news_feed", BUS_RECORD_SCHEMA), out,
                                        interval="1 second", metrics=("page_pv", "registrations"))
    try:
        queries[0].processAllAvailable()
        for q in queries[1:]:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    hits = parse_messages(spark.read.parquet(folder))
    for metric in ("page_pv", "registrations"):
        live_rows = sorted(live_news.read_metric(spark, out, metric).collect())
        assert live_rows == sorted(live_news.batch_metric(hits, metric).collect())
        assert live_rows


def test_hot_search_words_closed_windows(spark):
    schema = "date string, ts timestamp, username string, keyword string, city string, platform string, version string"
    rows = [("2026-03-01", T0, "u", w, "c", "p", "v") for w in ["b", "a", "a", "c", "d"]]
    rows.append(("2026-03-01", T0 + dt.timedelta(minutes=5), "u", "z", "c", "p", "v"))
    tables = tempfile.mkdtemp(prefix="words-closed-")
    _append(spark, rows, schema, os.path.join(tables, "search_log.parquet"))
    out = tempfile.mkdtemp(prefix="words-closed-out-")
    top = live_shop.hot_search_words(spark, stream_table(spark, tables, "search_log"), out, lateness="0 seconds")
    first = sorted((r.position, r.word, r["count"]) for r in top.collect() if r.window_start == T0)
    assert first == [(1, "a", 2), (2, "b", 1), (3, "c", 1)]


def test_closed_window_visitors_and_bounces_match_the_partials_when_nothing_is_late(spark):
    base = 1772366400000  # 2026-03-01 12:00:00 UTC in epoch ms
    hits = [(base, 1, 10, "view"), (base + 1000, 1, 10, "view"), (base + 2000, "null", 10, "view"),
            (base + 6000, 2, 10, "view"), (base + 600_000, 3, 11, "view")]
    tables = tempfile.mkdtemp(prefix="bus-closed-")
    _append(spark, _bus_rows(0, hits), BUS_RECORD_SCHEMA, os.path.join(tables, "news_feed.parquet"))
    for job in (live.live_page_uv, live.live_bounces):
        closed = sorted(job(spark, tables, lateness="0 seconds").collect())
        merged = sorted(r for r in job(spark, tables).collect() if r.window_start < dt.datetime(2026, 3, 1, 12, 10))
        assert closed == merged and closed, job.__name__


def test_one_file_per_micro_batch_equals_the_batch_form(spark):
    schema = "ts timestamp, username string, product string, category string"
    tables = tempfile.mkdtemp(prefix="replay-")
    folder = os.path.join(tables, "product_hits.parquet")
    for minute in range(3):  # three time-ordered files, each one micro-batch
        t = T0 + dt.timedelta(minutes=minute, seconds=5)
        rows = [(t, "u", f"p{i % 4}", "c") for i in range(minute + 3)] + [(t, "u", "q", "d")]
        _append(spark, rows, schema, folder)
    stream = stream_table(spark, tables, "product_hits", max_files_per_trigger=1)
    streamed = live_shop.hot_products(spark, stream, tempfile.mkdtemp(prefix="replay-out-"))
    hits = spark.read.parquet(folder).where("category IS NOT NULL")
    w = F.window("ts", "60 seconds", "10 seconds")
    counts = hits.groupBy(w.alias("w"), "category", "product").agg(F.count("*").alias("clicks"))
    counts = counts.select(F.col("w.start").alias("window_start"), "category", "product", "clicks")
    ranked = counts.withColumn("position", F.row_number().over(
        Window.partitionBy("window_start", "category").orderBy(F.col("clicks").desc(), "product"))).where("position <= 3")
    want = sorted((r.window_start, r.category, r.position, r.product, r.clicks) for r in ranked.collect())
    got = sorted((r.window_start, r.category, r.position, r.product, r.clicks) for r in streamed.collect())
    assert got == want and len(got) > 6


def test_folders_read_stay_few_over_a_thousand_batches():
    from logweave.streaming.partials import MERGED, _top_folder, result_folders

    for batches in range(1000):
        folders = result_folders("p", batches)
        assert len(folders) <= 45
        sizes = [MERGED ** int(f.split("level=")[1].split("/")[0]) for f in folders]
        starts = [size * int(f.split("part=")[1]) for size, f in zip(sizes, folders)]
        assert starts == [sum(sizes[:k]) for k in range(len(sizes))] and sum(sizes) == batches
        assert not batches or _top_folder("p", batches - 1) in folders


def test_merged_folders_hold_every_batch_once_also_after_a_stop(spark, monkeypatch):
    from logweave.streaming import partials

    monkeypatch.setattr(partials, "MERGED", 3)
    path = os.path.join(tempfile.mkdtemp(), "partials")
    add_up = partials.totals("count")
    write = partials.partial_writer(path, lambda b: b, add_up)
    empty = spark.createDataFrame([], "word string, count bigint")
    for batch_id in range(11):
        batch = spark.createDataFrame([("a", 1), (f"w{batch_id}", 10)], empty.schema)
        if batch_id == 8:  # a stop after the batch's own folder, before the merges that end with it
            batch.write.parquet(partials._folder(path, 0, 8))
            assert partials.finished_batches(spark, path) == 8
        write(batch, batch_id)
        assert partials.finished_batches(spark, path) == batch_id + 1
        got = {r.word: r["count"] for r in add_up(partials.read_partials(spark, path, empty)).collect()}
        assert got == {"a": batch_id + 1} | {f"w{k}": 10 for k in range(batch_id + 1)}
    assert partials.read_partials(spark, path, empty).count() == 10 + 2 + 2
    assert {r.word for r in partials.read_partials(spark, path, empty, before=4).collect()} == {"a", "w0", "w1", "w2", "w3"}


def test_landed_offsets_are_told_from_new_ones(spark):
    from logweave.streaming.offsets import mark_landed, not_landed

    path = os.path.join(tempfile.mkdtemp(), "offsets")
    schema = "topic string, partition int, offset bigint"
    first = [("a", 0, k) for k in (0, 1, 7, 32768, 32769, 10**12)] + [("b", 1, 5)]
    mark_landed(spark.createDataFrame(first, schema), path, 0)
    mark_landed(spark.createDataFrame([("a", 0, 8)], schema), path, 1)
    asked = first + [("a", 0, k) for k in (2, 6, 8, 9, 32767, 32770, 10**12 + 1)] + [("a", 1, 5), ("b", 0, 5)]
    new = set(asked) - set(first)
    assert {tuple(r) for r in not_landed(spark, spark.createDataFrame(asked, schema), path, 1).collect()} == new
    assert {tuple(r) for r in not_landed(spark, spark.createDataFrame(asked, schema), path, 2).collect()} == new - {("a", 0, 8)}


def test_the_bus_job_goes_on_where_it_stopped(spark, monkeypatch):
    # A folder stands in for the message bus.
    folder, out = tempfile.mkdtemp(prefix="bus-"), tempfile.mkdtemp(prefix="live-")
    monkeypatch.setattr(live, "stream_bus", lambda session, servers, topics: session.readStream.schema(BUS_RECORD_SCHEMA).parquet(folder))
    base = 1772366400000
    _append(spark, _bus_rows(0, [(base, 1, 10, "view"), (base + 7000, 2, 10, "view"), (base, "null", "null", "register")]), BUS_RECORD_SCHEMA, folder)
    for _ in range(8):
        found = live.news_bus_totals(spark, "broker:9092", ["site-hits"], out, seconds=8).collect()
        if len(found) == 3:
            break
    assert sorted((r.metric, r.item, r.value, r.today, r.total) for r in found if r.item) == [("page_pv", "10", 1, 1, 1), ("page_pv", "10", 1, 2, 2)]
    assert [(r.value, r.total) for r in found if not r.item] == [(1, 1)]
