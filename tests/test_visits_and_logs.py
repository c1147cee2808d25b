"""Visits, search terms, text log loading, replays and running charges on small rows made for the test."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from logweave.jobs import live, news
from logweave.plans import news as news_plans
from logweave.plans import search, visits
from logweave.sources.news_feed import BUS_RECORD_SCHEMA
from logweave.streaming.ads import charge_clicks_stream

HITS = "date date, ts bigint, userid bigint, pageid bigint, section string, action string"
DAY = dt.date(2026, 3, 1)
MINUTE = 60_000
MIDNIGHT = 1_772_409_600_000


def test_a_visit_goes_on_over_midnight_and_ends_after_the_gap(spark):
    times = [MIDNIGHT - 29 * MINUTE, MIDNIGHT + MINUTE, MIDNIGHT + MINUTE, MIDNIGHT + 31 * MINUTE + 1, 2**63 - 1, -(2**63)]
    pages = [None, 7, 3, 5, None, 9]
    hits = spark.createDataFrame([(DAY, t, 1, p, "news", "view") for t, p in zip(times, pages)], HITS)
    got = {r.visit_no: tuple(r)[2:] for r in visits.visit_sessions(hits).collect()}
    assert got == {
        1: (times[5], times[5], 1, 1, 9, 9),
        2: (times[0], times[2], 3, 2, None, 3),
        3: (times[3], times[3], 1, 1, 5, 5),
        4: (times[4], times[4], 1, 0, None, None),
    }


def test_visits_need_two_shuffles_and_count_repeated_views(spark):
    rows = [(MIDNIGHT - MINUTE, 1, 7), (MIDNIGHT - MINUTE, 1, None), (MIDNIGHT, 1, 7), (MIDNIGHT, 1, 3), (MIDNIGHT + 31 * MINUTE, 1, None)]
    rows += [(-1, 2, None), (0, 2, 5), (0, None, 5)]
    views = [(DAY, t, u, p, "news", "view") for t, u, p in rows] * 2 + [(DAY, None, 3, 5, "news", "view"), (DAY, 0, 3, 5, "news", "VIEW")]
    found = visits.visit_sessions(spark.createDataFrame(views, HITS))
    assert sorted(tuple(r) for r in found.where("userid < 3").collect()) == [
        (1, 1, MIDNIGHT - MINUTE, MIDNIGHT, 8, 2, 7, 3),
        (1, 2, MIDNIGHT + 31 * MINUTE, MIDNIGHT + 31 * MINUTE, 2, 0, None, None),
        (2, 1, -1, 0, 4, 1, None, 5),
    ]
    assert [tuple(r) for r in found.where("userid = 3").collect()] == [(3, 1, None, None, 1, 1, 5, 5)]
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2


def test_search_terms_ignore_case_form_and_white_space_only():
    assert search.search_term(" STRASSE　  Nord ") == search.search_term("straße nord")
    assert search.search_term("Café") == search.search_term("CAFÉ") != search.search_term("cafe")
    assert search.search_term("a\x1cb") != search.search_term("a b")
    assert search.search_term(" \t ") == search.search_term("") == ""


def test_text_log_keeps_every_line_either_in_the_table_or_in_quarantine(spark):
    lines = [
        b"2026-03-01\x0112\x01null\x014\x01sport\x01view",
        b"2026-03-01\x0112\x01null\x014\x01sport\x01view",
        b"2026-03-02\x019223372036854775807\x015\x01NULL\x01a b\x01view \r",
        b"2026-03-02\x019223372036854775808\x015\x01NULL\x01a\x01view",
        b"2026-03-02 12 5 6 a view",
        b"\xff\x01",
        b"",
    ]
    logs = tempfile.mkdtemp(prefix="text-log-")
    with open(os.path.join(logs, "part.txt"), "wb") as file:
        file.write(b"\n".join(lines) + b"\n")
    out = os.path.join(tempfile.mkdtemp(prefix="text-log-"), "out")
    got = news.news_text_log_load(spark, logs, "text_log_of_the_test", out).collect()
    good = (DAY, 12, None, 4, "sport", "view")
    late = (dt.date(2026, 3, 2), 2**63 - 1, 5, None, "a b", "view \r")
    assert sorted(map(tuple, got), key=lambda r: r[1]) == [good, good, late]
    aside = spark.read.parquet(f"{out}/status=quarantine").collect()
    assert sorted(bytes(r.line) for r in aside) == sorted(lines[3:])


def test_a_log_without_a_valid_line_is_an_empty_table_and_a_failed_load_keeps_the_old_one(spark):
    logs = tempfile.mkdtemp(prefix="text-log-")
    for name, line in (("good", "2026-03-01\x0112\x01null\x014\x01sport\x01view"), ("bad", "no log line")):
        os.mkdir(os.path.join(logs, name))
        with open(os.path.join(logs, name, "part.txt"), "w") as file:
            print(line, file=file)
    table, out = "text_log_over_another", os.path.join(logs, "out")
    assert news.news_text_log_load(spark, f"{logs}/good", table, out).count() == 1
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        news.news_text_log_load(spark, f"{logs}/bad", table, out)
    assert spark.table(table).count() == 1
    assert news.news_text_log_load(spark, f"{logs}/bad", table).count() == 0
    assert news.news_text_log_load(spark, f"{logs}/good", table).count() == 1


def test_a_replay_that_was_stopped_while_writing_starts_again(spark):
    tables = tempfile.mkdtemp(prefix="replay-")
    spark.createDataFrame([(DAY, MIDNIGHT, None, 4, "sport", "view")], HITS).write.parquet(f"{tables}/news_access.parquet")
    os.makedirs(f"{tables}/out/messages/_temporary/0")
    assert live.news_log_replay(spark, tables, out_dir=f"{tables}/out").where("metric = 'page_pv'").first().value == 1


def test_a_replay_that_is_run_again_changes_nothing(spark):
    tables = tempfile.mkdtemp(prefix="replay-")
    rows = [(DAY, MIDNIGHT, None, 4, "sport", a) for a in ("view", "view", "view ", "register")]
    spark.createDataFrame(rows, HITS).write.parquet(f"{tables}/news_access.parquet")
    out = os.path.join(tables, "out")
    first, second = (sorted(map(str, live.news_log_replay(spark, tables, out_dir=out).collect())) for _ in range(2))
    assert first == second
    assert any("page_pv" in r and "value=2" in r for r in first)


def test_a_click_is_charged_once_however_late_it_is_logged_again(spark):
    folder = tempfile.mkdtemp(prefix="charges-")
    schema = "ts timestamp, date string, username string, ad_id bigint"
    time = dt.datetime(2026, 3, 1, 12)
    blacklist = spark.createDataFrame([("bot", True), ("eve", False)], "username string, blocked boolean")
    for arrived in ([(time, "d", None, 1), (time, "d", "bot", 1)], [(time, "d", None, 1), (time, "d", "eve", 1)]):
        spark.createDataFrame(arrived, schema).coalesce(1).write.mode("append").parquet(f"{folder}/clicks")
        clicks = spark.readStream.schema(schema).parquet(f"{folder}/clicks")
        got = charge_clicks_stream(spark, clicks, blacklist, f"{folder}/out").collect()
    assert [tuple(r) for r in got] == [(1, 2)]


def test_late_hits_are_parsed_once_and_counted_once(spark, monkeypatch):
    checked, report = [], news_plans.arrival_delays
    monkeypatch.setattr(news_plans, "arrival_delays", lambda messages: report(checked.append(messages) or messages))
    # Bus messages made up for the test: one comes twice, one has no offset, the last three are no hits.
    at = dt.datetime.fromtimestamp(MIDNIGHT / 1000 + 90, dt.timezone.utc)
    texts = [f"2026-03-01 {MIDNIGHT - 1} null 4 sport view".encode(), f"2026-03-02 {MIDNIGHT} 5 null NULL view".encode()]
    values = [(texts[0], 0), (texts[0], 0), (texts[0], 7), (texts[1], 1), (texts[1], None), (b"2026-03-01 1 2", 2), (None, 3), (b"\xff", 4)]
    tables = tempfile.mkdtemp(prefix="late-")
    spark.createDataFrame([(None, v, "hits", 0, o, at, 0) for v, o in values], BUS_RECORD_SCHEMA).write.parquet(f"{tables}/news_feed.parquet")
    got = sorted(tuple(r)[2:] for r in news.news_hits_late_report(spark, tables).collect())
    assert got == [(DAY, 2, 2, 2, 0, 0, 90_001, 90_001, 0, 7), (DAY + dt.timedelta(1), 2, 0, 2, 0, 0, 90_000, 90_000, 1, 1)]
    assert checked[0]._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
