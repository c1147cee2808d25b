"""Streaming jobs: each reads its table as a stream, runs to the end of the
available input with a checkpoint per query, and returns the final result.

Rerun with the same ``out_dir``, a job resumes from its checkpoints and
processes only input that arrived since.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from logweave.sources.news_feed import BUS_RECORD_SCHEMA, VALID_HITS_SQL, log_messages
from logweave.sources.tables import read_table
from logweave.streaming import ads as live_ads
from logweave.streaming import news as live_news
from logweave.streaming import shop as live_shop
from logweave.streaming import words as live_words
from logweave.streaming.devices import device_traffic_windows
from logweave.streaming.sources import stream_bus, stream_event_bodies, stream_table
from logweave.workspace import fresh_dir, is_complete, replace_table


def _bus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(spark, tables_dir, "news_feed", BUS_RECORD_SCHEMA)


def _landing(spark: SparkSession, tables_dir: str, out: str) -> str:
    return live_news.land_news_feed(_bus(spark, tables_dir), f"{out}/landing", f"{out}/ingest-checkpoint")


def news_feed_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land valid, once-only news hits (quarantining malformed messages) and return the landed hits."""
    out = out_dir or fresh_dir(spark, "news-feed")
    landing = _landing(spark, tables_dir, out)
    return live_news.landed_hits(spark, landing, streaming=False)


def _live_metric(spark, tables_dir, metric, size, slide=None, out_dir=None) -> DataFrame:
    out = out_dir or fresh_dir(spark, f"live-{metric}")
    landing = _landing(spark, tables_dir, out)
    return live_news.run_metric(spark, landing, metric, f"{out}/{metric}", size, slide)


def live_page_pv(
    spark: SparkSession,
    tables_dir: str,
    window: str = "5 seconds",
    lateness: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Views per page per window; with ``lateness``, windows close on a watermark and late views drop."""
    if lateness is None:
        return _live_metric(spark, tables_dir, "page_pv", window, out_dir=out_dir)
    return _closed_metric(spark, tables_dir, "page_pv", window, lateness, out_dir)


def _closed_metric(spark, tables_dir, metric, window, lateness, out_dir) -> DataFrame:
    out = out_dir or fresh_dir(spark, f"live-{metric}-closed")
    landing = _landing(spark, tables_dir, out)
    return live_news.run_closed_metric(spark, landing, metric, f"{out}/{metric}", window, lateness)


def live_page_uv(
    spark: SparkSession,
    tables_dir: str,
    window: str = "5 seconds",
    lateness: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Distinct viewers per page per window; with ``lateness``, two chained aggregates close on a watermark."""
    if lateness is not None:
        return _closed_metric(spark, tables_dir, "page_uv", window, lateness, out_dir)
    return _live_metric(spark, tables_dir, "page_uv", window, out_dir=out_dir)


def live_registrations(
    spark: SparkSession, tables_dir: str, window: str = "5 seconds", out_dir: str | None = None
) -> DataFrame:
    """New registrations per tumbling window of event time."""
    return _live_metric(spark, tables_dir, "registrations", window, out_dir=out_dir)


def live_bounces(
    spark: SparkSession,
    tables_dir: str,
    window: str = "5 seconds",
    lateness: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Single-view visitors per window; with ``lateness``, two chained aggregates close on a watermark."""
    if lateness is not None:
        return _closed_metric(spark, tables_dir, "bounces", window, lateness, out_dir)
    return _live_metric(spark, tables_dir, "bounces", window, out_dir=out_dir)


def live_section_pv(
    spark: SparkSession, tables_dir: str, window: str = "5 seconds", out_dir: str | None = None
) -> DataFrame:
    """Views per news section per tumbling window (null section is a group)."""
    return _live_metric(spark, tables_dir, "section_pv", window, out_dir=out_dir)


def live_hits_count(
    spark: SparkSession, tables_dir: str, window: str = "5 seconds", out_dir: str | None = None
) -> DataFrame:
    """All valid hits and distinct action texts per window: the stream's heartbeat."""
    return _live_metric(spark, tables_dir, "hits_count", window, out_dir=out_dir)


def approx_live_page_uv(
    spark: SparkSession, tables_dir: str, size: str = "1 hour", slide: str = "10 minutes", out_dir: str | None = None
) -> DataFrame:
    """Estimated distinct viewers per page over sliding windows, from mergeable HLL sketches."""
    return _live_metric(spark, tables_dir, "approx_page_uv", size, slide, out_dir)


def news_live_report(
    spark: SparkSession, tables_dir: str, window: str = "5 seconds", out_dir: str | None = None
) -> DataFrame:
    """One bus read feeding five live metrics, each resumed where it stopped, in long form."""
    return live_news.live_report(spark, _bus(spark, tables_dir), out_dir or fresh_dir(spark, "news-live"), window)


def news_log_replay(
    spark: SparkSession, tables_dir: str, window: str = "5 seconds", out_dir: str | None = None
) -> DataFrame:
    """Backfill the live report: the saved news log goes through the live job as bus messages.

    The messages are written once below ``out_dir`` before any is read, so a
    replay that was stopped goes on where it was.
    """
    out = out_dir or fresh_dir(spark, "news-replay")
    messages = f"{out}/messages"
    if not is_complete(spark, messages):
        log_messages(read_table(spark, tables_dir, "news_access")).write.mode("overwrite").parquet(messages)
    records = spark.readStream.schema(BUS_RECORD_SCHEMA).parquet(messages)
    return live_news.live_report(spark, records, out, window)


def feed_word_count(
    spark: SparkSession, tables_dir: str, window: str = "2 seconds", out_dir: str | None = None
) -> DataFrame:
    """Words of raw bus messages (empty tokens kept) per window of arrival time."""
    out = out_dir or fresh_dir(spark, "feed-words")
    return live_words.feed_word_count(spark, _bus(spark, tables_dir), out, window)


def live_word_count(
    spark: SparkSession, tables_dir: str, window: str = "1 second", out_dir: str | None = None
) -> DataFrame:
    """Words of search keywords (empty tokens dropped) per tumbling window of event time."""
    searches = stream_table(spark, tables_dir, "search_log")
    return live_words.search_word_count(spark, searches, out_dir or fresh_dir(spark, "search-words"), window)


def running_word_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word totals since the stream started, kept in the checkpointed state store."""
    docs = stream_table(spark, tables_dir, "documents")
    return live_words.running_word_count(spark, docs, out_dir or fresh_dir(spark, "running-words"))


def persisted_word_count(spark: SparkSession, tables_dir: str, url: str, out_dir: str | None = None) -> DataFrame:
    """Snapshots of running word counts appended to a table of the database at ``url``, which all executors reach."""
    docs = stream_table(spark, tables_dir, "documents")
    return live_words.persisted_word_count(spark, docs, out_dir or fresh_dir(spark, "persisted-words"), url)


def hot_search_words(
    spark: SparkSession, tables_dir: str, lateness: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Top three search keywords per 60 s window sliding every 10 s."""
    searches = stream_table(spark, tables_dir, "search_log")
    return live_shop.hot_search_words(spark, searches, out_dir or fresh_dir(spark, "hot-words"), lateness=lateness)


def search_word_window_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Searches of every keyword per 60 s window sliding every 10 s, for readers who need more than the top three."""
    searches = stream_table(spark, tables_dir, "search_log")
    return live_shop.search_word_counts(spark, searches, out_dir or fresh_dir(spark, "search-word-windows"))


def hot_products(
    spark: SparkSession, tables_dir: str, lateness: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Top three products per category per 60 s window sliding every 10 s."""
    hits = stream_table(spark, tables_dir, "product_hits")
    return live_shop.hot_products(spark, hits, out_dir or fresh_dir(spark, "hot-products"), lateness=lateness)


def blacklist_filter(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ad clicks that may be billed, streamed against the static blacklist."""
    clicks = stream_table(spark, tables_dir, "ad_clicks")
    blacklist = read_table(spark, tables_dir, "blacklist")
    return live_ads.filter_clicks_stream(spark, clicks, blacklist, out_dir or fresh_dir(spark, "billable-clicks"))


def ad_charges_running(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Chargeable clicks per advert since the stream began, each click charged once."""
    clicks, blacklist = stream_table(spark, tables_dir, "ad_clicks"), read_table(spark, tables_dir, "blacklist")
    return live_ads.charge_clicks_stream(spark, clicks, blacklist, out_dir or fresh_dir(spark, "ad-charges"))


def live_news_totals(
    spark: SparkSession, tables_dir: str, window: str = "5 seconds", out_dir: str | None = None, table: str = "live_news_totals"
) -> DataFrame:
    """Registrations and page views per window with their sums so far, saved as a table for the dashboard."""
    out = out_dir or fresh_dir(spark, "news-totals")
    replace_table(live_news.news_totals(spark, _bus(spark, tables_dir), out, window), table, fresh_dir(spark, table))
    return spark.table(table)


def news_bus_totals(
    spark: SparkSession, servers: str, topics: list[str], out_dir: str, window: str = "5 seconds", seconds: float | None = None
) -> DataFrame:
    """Run the live news job on a message bus until it is stopped, or for some seconds; then return the totals.

    ``servers`` are the bus's addresses.  Started again with the same
    ``out_dir``, the job goes on where it stopped.
    """
    # Otherwise the wait below would end at once with the error of a query that failed earlier in the session.
    spark.streams.resetTerminated()
    queries = live_news.start_live_news(spark, stream_bus(spark, servers, topics), out_dir, size=window)
    try:
        spark.streams.awaitAnyTermination(seconds)
    finally:
        for query in queries:
            query.stop()
    metrics = [live_news.long_form(m, live_news.read_metric(spark, out_dir, m, window)) for m in ("registrations", "page_pv")]
    return live_news.running_totals(metrics[0].unionByName(metrics[1]))


def live_device_traffic(
    spark: SparkSession, events_dir: str, window: str = "5 minutes", preview: int = 0, out_dir: str | None = None
) -> DataFrame:
    """Traffic of the app per window, from log-agent events (binary column ``body``) that land in a folder."""
    lines = stream_event_bodies(spark, events_dir)
    return device_traffic_windows(spark, lines, out_dir or fresh_dir(spark, "device-traffic"), window, preview)


def ad_billing_delivery(
    spark: SparkSession, tables_dir: str, send: Callable[[str, Iterator[pa.RecordBatch]], None], out_dir: str | None = None
) -> None:
    """Hand every chargeable ad click to the billing service's ``send``, each click once."""
    clicks, blacklist = stream_table(spark, tables_dir, "ad_clicks"), read_table(spark, tables_dir, "blacklist")
    live_ads.deliver_clicks_stream(clicks, blacklist, send, out_dir or fresh_dir(spark, "ad-billing"))


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests to check the jobs above.
# Windows are epoch-aligned and half-open; a sliding window of 60 s every 10 s holds a row in 6 windows.

NEWS_FEED_INGEST_SQL = VALID_HITS_SQL + """
SELECT topic, "partition", "offset", date, ts, userid, pageid, section, action FROM hits
"""

LIVE_PAGE_PV_SQL = VALID_HITS_SQL + """
SELECT window_start, window_start + INTERVAL '5 seconds' AS window_end, pageid, count(*) AS pv
FROM w WHERE action = 'view' AND pageid IS NOT NULL GROUP BY window_start, pageid
"""

LIVE_PAGE_UV_SQL = VALID_HITS_SQL + """
SELECT window_start, window_start + INTERVAL '5 seconds' AS window_end, pageid,
       count(DISTINCT userid) + max(CASE WHEN userid IS NULL THEN 1 ELSE 0 END) AS uv
FROM w WHERE action = 'view' AND pageid IS NOT NULL GROUP BY window_start, pageid
"""

LIVE_REGISTRATIONS_SQL = VALID_HITS_SQL + """
SELECT window_start, window_start + INTERVAL '5 seconds' AS window_end, count(*) AS registrations
FROM w WHERE action = 'register' GROUP BY window_start
"""

LIVE_BOUNCES_SQL = VALID_HITS_SQL + """
SELECT window_start, window_start + INTERVAL '5 seconds' AS window_end, count(*) FILTER (WHERE n = 1) AS bounced
FROM (SELECT window_start, userid, count(*) AS n FROM w WHERE action = 'view' GROUP BY window_start, userid) u
GROUP BY window_start
"""

LIVE_SECTION_PV_SQL = VALID_HITS_SQL + """
SELECT window_start, window_start + INTERVAL '5 seconds' AS window_end, section, count(*) AS pv
FROM w WHERE action = 'view' GROUP BY window_start, section
"""

LIVE_HITS_COUNT_SQL = VALID_HITS_SQL + """
SELECT window_start, window_start + INTERVAL '5 seconds' AS window_end, count(*) AS hits,
       count(DISTINCT action) AS distinct_actions
FROM w GROUP BY window_start
"""

WINDOW_METRICS_SQL = """
SELECT 'page_pv' AS metric, window_start, window_start + INTERVAL '5 seconds' AS window_end,
       CAST(pageid AS VARCHAR) AS item, count(*) AS value
FROM w WHERE action = 'view' AND pageid IS NOT NULL GROUP BY window_start, pageid
UNION ALL
SELECT 'page_uv', window_start, window_start + INTERVAL '5 seconds', CAST(pageid AS VARCHAR),
       count(DISTINCT userid) + max(CASE WHEN userid IS NULL THEN 1 ELSE 0 END)
FROM w WHERE action = 'view' AND pageid IS NOT NULL GROUP BY window_start, pageid
UNION ALL
SELECT 'registrations', window_start, window_start + INTERVAL '5 seconds', NULL, count(*)
FROM w WHERE action = 'register' GROUP BY window_start
UNION ALL
SELECT 'bounces', window_start, window_start + INTERVAL '5 seconds', NULL, count(*) FILTER (WHERE n = 1)
FROM (SELECT window_start, userid, count(*) AS n FROM w WHERE action = 'view' GROUP BY window_start, userid) u
GROUP BY window_start
UNION ALL
SELECT 'section_pv', window_start, window_start + INTERVAL '5 seconds', section, count(*)
FROM w WHERE action = 'view' GROUP BY window_start, section
"""

NEWS_LIVE_REPORT_SQL = VALID_HITS_SQL + WINDOW_METRICS_SQL

NEWS_LOG_REPLAY_SQL = """
WITH w AS (SELECT time_bucket(INTERVAL '5 seconds', epoch_ms(ts)) AS window_start, userid, pageid, action,
                  CASE WHEN lower(section) <> 'null' THEN section END AS section
           FROM news_access
           WHERE coalesce(section <> '' AND NOT contains(section, ' '), true) AND action <> '' AND NOT contains(action, ' ')
             AND ts BETWEEN -9223000000000000 AND 9223000000000000)
""" + WINDOW_METRICS_SQL

FEED_WORD_COUNT_SQL = """
WITH texts AS (SELECT time_bucket(INTERVAL '2 seconds', timezone('UTC', "timestamp")) AS window_start,
                      try(decode(value)) AS s
               FROM news_feed WHERE value IS NOT NULL),
     words AS (SELECT window_start, unnest(string_split(rtrim(s, ' '), ' ')) AS word
               FROM texts WHERE s IS NOT NULL AND rtrim(s, ' ') <> '')
SELECT window_start, window_start + INTERVAL '2 seconds' AS window_end, word, count(*) AS count
FROM words GROUP BY window_start, word
"""

LIVE_WORD_COUNT_SQL = """
WITH words AS (SELECT time_bucket(INTERVAL '1 second', timezone('UTC', ts)) AS window_start,
                      unnest(list_filter(string_split(keyword, ' '), lambda x: x <> '')) AS word
               FROM search_log WHERE keyword IS NOT NULL)
SELECT window_start, window_start + INTERVAL '1 second' AS window_end, word, count(*) AS count
FROM words GROUP BY window_start, word
"""

HOT_SEARCH_WORDS_SQL = """
WITH rows_ AS (SELECT timezone('UTC', ts) AS t, keyword AS word FROM search_log WHERE keyword IS NOT NULL),
     windows AS (SELECT time_bucket(INTERVAL '10 seconds', t) - k * INTERVAL '10 seconds' AS window_start, word
                 FROM rows_, range(0, 6) r(k)),
     counted AS (SELECT window_start, word, count(*) AS count FROM windows GROUP BY window_start, word),
     ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word) AS INTEGER)
                          AS position FROM counted)
SELECT window_start, window_start + INTERVAL '60 seconds' AS window_end, position, word, count
FROM ranked WHERE position <= 3
"""

SEARCH_WORD_WINDOW_COUNTS_SQL = """
WITH rows_ AS (SELECT timezone('UTC', ts) AS t, keyword AS word FROM search_log WHERE keyword IS NOT NULL),
     windows AS (SELECT time_bucket(INTERVAL '10 seconds', t) - k * INTERVAL '10 seconds' AS window_start, word
                 FROM rows_, range(0, 6) r(k))
SELECT window_start, window_start + INTERVAL '60 seconds' AS window_end, word, count(*) AS count
FROM windows GROUP BY window_start, word
"""

HOT_PRODUCTS_SQL = """
WITH rows_ AS (SELECT timezone('UTC', ts) AS t, category, product FROM product_hits WHERE category IS NOT NULL),
     windows AS (SELECT time_bucket(INTERVAL '10 seconds', t) - k * INTERVAL '10 seconds' AS window_start,
                        category, product
                 FROM rows_, range(0, 6) r(k)),
     counted AS (SELECT window_start, category, product, count(*) AS clicks FROM windows
                 GROUP BY window_start, category, product),
     ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY window_start, category ORDER BY clicks DESC, product)
                               AS INTEGER) AS position FROM counted)
SELECT window_start, window_start + INTERVAL '60 seconds' AS window_end, category, position, product, clicks
FROM ranked WHERE position <= 3
"""

RUNNING_WORD_COUNT_SQL = """
WITH parts AS (SELECT string_split(text, chr(10)) AS p, ends_with(text, chr(10)) AS ends_in_newline
               FROM documents WHERE text IS NOT NULL),
     lines AS (SELECT unnest(CASE WHEN ends_in_newline THEN list_slice(p, 1, len(p) - 1) ELSE p END) AS line
               FROM parts),
     words AS (SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS word FROM lines WHERE rtrim(line, ' ') <> '')
SELECT word, count(*) AS count FROM words GROUP BY word
"""

LIVE_NEWS_TOTALS_SQL = VALID_HITS_SQL + """,
     m AS (SELECT 'registrations' AS metric, CAST(NULL AS VARCHAR) AS item, window_start, count(*) AS value
           FROM w WHERE action = 'register' GROUP BY window_start
           UNION ALL
           SELECT 'page_pv', CAST(pageid AS VARCHAR), window_start, count(*)
           FROM w WHERE action = 'view' AND pageid IS NOT NULL GROUP BY window_start, pageid)
SELECT metric, item, window_start, window_start + INTERVAL '5 seconds' AS window_end, value,
       CAST(sum(value) OVER (PARTITION BY metric, item, CAST(window_start AS DATE) ORDER BY window_start) AS BIGINT) AS today,
       CAST(sum(value) OVER (PARTITION BY metric, item ORDER BY window_start) AS BIGINT) AS total
FROM m
"""
