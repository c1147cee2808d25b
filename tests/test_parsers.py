"""Log, message and JSON parsers with their quarantines."""

from pyspark.sql import functions as F

from logweave.sources import device_log, news_feed


def test_device_lines_valid_and_quarantined(spark):
    lines = [
        "1\tabc\t10\t20",
        "1\tabc\t10\t20\t",  # extra tab: empty piece dropped, still valid
        "",
        "   ",
        "ts\tdevice\tup\tdown",
        "2\tdev\t-\t5",
        "3\tdev\t5\t6\r",
        "4 dev\t5\t6",
        "5\tdev\t99999999999999999999\t1",
        "6\tdev\t3000000000\t1",
    ]
    raw = spark.createDataFrame([(s,) for s in lines], "line string")
    valid = device_log.parse_lines(raw).collect()
    assert [(r.ts, r.device_id, r.up_traffic, r.down_traffic) for r in valid] == [
        (1, "abc", 10, 20), (1, "abc", 10, 20), (6, "dev", 3_000_000_000, 1)
    ]
    bad = device_log.quarantined_lines(raw)
    assert bad.count() == len(lines) - 3
    blanks = bad.where(device_log.is_blank("line")).count()
    assert blanks == 2


def test_bus_messages_validated_and_deduplicated(spark):
    rows = [
        (b"2026-03-01 1772325411822 7 9 tech view", "t", 0, 0),
        (b"2026-03-01 1772325411822 7 9 tech view", "t", 0, 0),  # redelivered copy
        (b"2026-03-01 1772325411823 NULL Null null register", "t", 0, 1),
        (b"2026-03-01 1772325411824 7 9 tech", "t", 0, 2),  # five fields
        (b"2026-03-01 1772325411825  7 9 tech view", "t", 0, 3),  # doubled space
        (b"2026-03-01 x 7 9 tech view", "t", 0, 4),
        (b"2026-03-01 1772325411826 7 9 tech view\xff", "t", 0, 5),  # not UTF-8
        (None, "t", 0, 6),
    ]
    df = spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint").withColumns(
        {"timestamp": F.current_timestamp(), "key": F.lit(None).cast("binary"), "timestampType": F.lit(0)}
    )
    hits = news_feed.parse_messages(df).orderBy("offset").collect()
    assert [(h.offset, h.userid, h.pageid, h.section, h.action) for h in hits] == [
        (0, 7, 9, "tech", "view"), (1, None, None, None, "register")
    ]
    assert hits[0].ts.year == 2026
