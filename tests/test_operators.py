"""Operators checked against brute-force results on rows the tests build."""

import operator
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from logweave.operators import aggregates, custom, joins, layout, ranking, sampling, sets
from logweave.operators.filters import filter_by_params


def test_union_keeps_and_intersect_removes_duplicates(spark):
    a = spark.createDataFrame([("a",), ("a",), ("b",)], "x string")
    b = spark.createDataFrame([("a",), ("a",), ("c",)], "x string")
    assert sets.union_all(a, b).count() == 6
    assert [r.x for r in sets.intersect(a, b).collect()] == ["a"]


def test_empty_allow_lists_constrain_nothing_and_null_never_matches(spark):
    df = spark.createDataFrame([("x", "1"), (None, "2"), ("y", None)], "city string, v string")
    assert filter_by_params(df, {"city": [], "v": []}).count() == 3
    assert filter_by_params(df, {"city": ["x", "y"]}).count() == 2


def test_flag_false_does_not_block(spark):
    clicks = spark.createDataFrame([("u1",), ("u2",), ("u3",), (None,)], "username string")
    listing = spark.createDataFrame([("u1", True), ("u1", False), ("u2", False), ("u2", None)],
                                    "username string, blocked boolean")
    kept = sorted(r.username or "" for r in joins.anti_join_flagged(clicks, listing, "username", "blocked").collect())
    assert kept == ["", "u2", "u3"]


def test_cogroup_gives_empty_list_for_a_missing_side(spark):
    left = spark.createDataFrame([(1, "x"), (1, "y"), (1, "x"), (2, "z")], "id int, name string")
    right = spark.createDataFrame([(1, 5), (3, 6), (3, 6)], "id int, score int")
    got = {r.id: (r.names, r.scores) for r in joins.cogroup(left, right, "id", "name", "score", "names", "scores").collect()}
    assert got == {1: (["x", "x", "y"], [5]), 2: (["z"], []), 3: ([], [6, 6])}


def test_number_rows_matches_row_number_with_a_hot_group(spark):
    rnd = random.Random(3)
    rows = [("hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", None]), rnd.randint(0, 50), rnd.randint(0, 9))
            for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int, w int")
    order = [F.col("v").desc(), F.col("w").asc()]
    got = ranking.number_rows(df, ["g"], order, "n", num_partitions=7)
    brute = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(((r.g, r.n, r.v, r.w) for r in got.collect()), key=lambda t: (t[0] or "", t[1])) == sorted(
        ((r.g, r.n, r.v, r.w) for r in brute.collect()), key=lambda t: (t[0] or "", t[1])
    )


def test_top_n_breaks_ties_on_the_key(spark):
    df = spark.createDataFrame([("g", k, 1) for k in ["d", "c", "b", "a"]], "g string, k string, v int")
    top = ranking.top_n_per_group(df, ["g"], [F.col("v").desc(), F.col("k").asc()], 3)
    assert [r.k for r in top.orderBy("position").collect()] == ["a", "b", "c"]


def test_top_values_per_group_keeps_duplicates_and_empty_groups(spark):
    df = spark.createDataFrame([("c1", 90), ("c1", 95), ("c1", 90), ("c1", 10), ("c2", None), (None, 5)],
                               "c string, v bigint")
    got = {r.c: r.best for r in ranking.top_values_per_group(df, ["c"], "v", 3).collect()}
    assert got == {"c1": [95, 90, 90], "c2": [], None: [5]}


def test_top_k_keeps_duplicates(spark):
    df = spark.createDataFrame([(v,) for v in [12, 40, 8, 33, 40, 21, 2]], "n int")
    assert [r.n for r in ranking.top_k(df, [F.col("n").desc()], 3).orderBy("position").collect()] == [40, 40, 33]


def test_group_values_sorted_with_repeats(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("a", 3), ("a", None), ("b", 2)], "k string, v int")
    got = {r.k: r.values for r in aggregates.group_values(df, ["k"], "v").collect()}
    assert got == {"a": [1, 3, 3], "b": [2]}


def test_visitors_count_anonymous_once(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,)], "u bigint")
    assert df.agg(aggregates.visitors("u").alias("uv")).first().uv == 2


def test_observed_totals_come_from_the_same_action(spark):
    df = spark.range(10)
    observed, obs = aggregates.observe_totals(df, "t", total=F.sum("id"), rows=F.count(F.lit(1)))
    observed.write.format("noop").mode("overwrite").save()
    assert obs.get == {"total": 45, "rows": 10}


def test_sampling_sizes_and_subsets(spark):
    df = spark.range(2000).withColumn("k", F.col("id") % 7)
    s = sampling.sample_fraction(df, 0.5, seed=1)
    n = s.count()
    assert 1000 - 4 * 23 < n < 1000 + 4 * 23
    assert s.subtract(df).count() == 0
    assert sampling.sample_n(df, 3, seed=2).count() == 3
    assert sampling.sample_n(df.limit(2), 3, seed=2).count() == 2
    first = sorted(r.id for r in sampling.sample_n(df, 5, seed=9).collect())
    assert first == sorted(r.id for r in sampling.sample_n(df, 5, seed=9).collect())


def test_layout_partition_tags(spark):
    df = spark.range(0, 60, numPartitions=6)
    compacted = layout.compact(df, 3)
    assert compacted.rdd.getNumPartitions() == 3
    assert {r.to_partition for r in compacted.collect()} == {1, 2, 3}
    spread = layout.rebalance(df.coalesce(1), 4)
    counts = spread.groupBy("partition").count().collect()
    assert len(counts) == 4 and max(r["count"] for r in counts) <= 1.2 * 60 / 4


def test_reduce_groups_equals_builtin_sum(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 5), (None, 7), ("a", None)], "k string, v bigint")
    got = {r.k: r.v for r in custom.reduce_groups(df.repartition(3), ["k"], "v", operator.add, "bigint").collect()}
    assert got == {"a": 3, "b": 5, None: 7}


def test_lookup_join_drops_misses_and_null_values(spark):
    df = spark.createDataFrame([("a",), ("b",), ("c",)], "name string")
    lookup = spark.createDataFrame([("a", 1.5), ("b", None)], "name string, score double")
    assert [(r.name, r.score) for r in joins.lookup_join(df, lookup, "name").collect()] == [("a", 1.5)]


def test_user_functions_per_row_one_to_many_and_per_partition(spark):
    df = spark.createDataFrame([(1, "a b"), (2, ""), (3, None)], "id int, s string")
    doubled = custom.map_values(df, lambda s: s * 2, "id", "int", "twice")
    assert sorted(r.twice for r in doubled.collect()) == [2, 4, 6]
    words = custom.flat_map_rows(df, lambda s: (s or "").split(), "s", "word", "string")
    assert sorted((r.id, r.word) for r in words.collect()) == [(1, "a"), (1, "b")]

    def count_rows(batches):
        import pandas as pd

        total = sum(len(b) for b in batches)
        yield pd.DataFrame({"rows": [total]})

    counted = custom.map_partitions(df.repartition(2), count_rows, "rows long")
    assert sum(r.rows for r in counted.collect()) == 3


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    rows = [("hot", i % 5) for i in range(500)] + [("cold", 1), ("x", 2), (None, 3)]
    big = spark.createDataFrame(rows, "k string, v int")
    small = spark.createDataFrame([("hot", "H"), ("hot", "H2"), ("cold", "C"), (None, "N")], "k string, label string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        salted = joins.salted_join(big, small, ["k"], how, buckets=7)
        plain = big.join(small, ["k"], how)
        assert sorted(map(tuple, salted.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr), how
