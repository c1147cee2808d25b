"""Sampling and partition-layout jobs over the small tables: their stated properties."""

import math
import os

from logweave.jobs import layout
from tests.conftest import data_dir


def test_fraction_sample_is_a_sub_multiset_of_the_right_size_and_repeats(spark):
    folder = data_dir("sf0.01")
    hits = spark.read.parquet(os.path.join(folder, "news_access.parquet"))
    n = hits.count()
    sample = layout.sample_hits_fraction(spark, folder, p=0.5, seed=11)
    size = sample.count()
    assert abs(size - 0.5 * n) <= 4 * math.sqrt(n * 0.25)
    assert sample.exceptAll(hits).count() == 0  # every kept row, with its repeats, is an input row
    again = layout.sample_hits_fraction(spark, folder, p=0.5, seed=11)
    assert again.exceptAll(sample).count() == 0 and sample.exceptAll(again).count() == 0


def test_n_sample_has_exactly_n_rows_from_the_input(spark):
    folder = data_dir("sf0.001")
    hits = spark.read.parquet(os.path.join(folder, "news_access.parquet"))
    sample = layout.sample_hits_n(spark, folder, n=5, seed=3)
    assert sample.count() == 5
    assert sample.exceptAll(hits).count() == 0
    assert sorted(sample.collect()) == sorted(layout.sample_hits_n(spark, folder, n=5, seed=3).collect())


def test_partition_tags_compaction_and_rebalancing(spark):
    folder = data_dir("sf0.001")
    infos = spark.read.parquet(os.path.join(folder, "student_infos.parquet"))
    tagged = layout.tag_partitions(spark, folder)
    assert tagged.count() == infos.count() and tagged.where("partition < 1").count() == 0
    compacted = layout.compact_partitions(spark, folder, n=1)
    assert {r.to_partition for r in compacted.collect()} == {1}
    spread = layout.rebalance_partitions(spark, folder, n=4)
    sizes = [r["count"] for r in spread.groupBy("partition").count().collect()]
    assert len(sizes) == 4 and sum(sizes) == spark.read.parquet(os.path.join(folder, "news_access.parquet")).count()
    assert max(sizes) <= 1.2 * sum(sizes) / 4


def test_user_function_forms_over_the_news_log(spark):
    folder = data_dir("sf0.001")
    hits = spark.read.parquet(os.path.join(folder, "news_access.parquet"))
    rows = layout.apply_user_function(spark, folder, form="row")
    assert rows.count() == hits.count()
    assert rows.where("action_normalised <> lower(trim(action))").count() == 0
    ids = layout.apply_user_function(spark, folder, form="one_to_many").count()
    assert ids == hits.where("userid IS NOT NULL").count() + hits.where("pageid IS NOT NULL").count()
    per_partition = layout.apply_user_function(spark, folder, form="partition")
    assert per_partition.groupBy().sum("rows").first()[0] == hits.count()
