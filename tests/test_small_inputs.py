"""Small inputs: the expected results follow from the rows themselves."""

from logweave.operators import aggregates, joins, layout, ranking
from logweave.plans.devices import secondary_sort


def test_secondary_sort_orders_by_first_then_second(spark):
    pairs = [(10, 8), (9, 20), (10, 7), (9, 3)]
    parsed = spark.createDataFrame([(0, "d", a, b) for a, b in pairs],
                                   "ts bigint, device_id string, up_traffic bigint, down_traffic bigint")
    got = [(r.up_traffic, r.down_traffic) for r in secondary_sort(parsed).orderBy("position").collect()]
    assert got == [(9, 3), (9, 20), (10, 7), (10, 8)]


def test_best_three_scores_per_class(spark):
    rows = [("red", s) for s in (31, 12, 48, 9)] + [("blue", s) for s in (5, 66, 5)]
    df = spark.createDataFrame(rows, "team string, score int")
    got = {r.team: r.best for r in ranking.top_values_per_group(df, ["team"], "score", 3).collect()}
    assert got == {"red": [48, 31, 12], "blue": [66, 5, 5]}


def test_sums_counts_first_rows_and_a_shared_factor(spark):
    df = spark.createDataFrame([(n,) for n in (14, 3, 25, 8)], "n int")
    assert aggregates.total(df, "n").first().total == 50
    assert aggregates.row_count(df).first()["count"] == 4
    assert [r.n for r in ranking.top_k(df, ["n"], 3).orderBy("position").collect()] == [3, 8, 14]
    assert sorted(r.n for r in layout.apply_parameter(df, "n", 7).collect()) == [21, 56, 98, 175]


def test_counts_and_sums_per_key(spark):
    points = spark.createDataFrame([("red", 4), ("blue", 11), ("red", 19), ("red", 2)], "team string, points int")
    assert {r.team: r["count"] for r in aggregates.count_by_key(points, ["team"]).collect()} == {"red": 3, "blue": 1}
    assert {r.team: r.points for r in aggregates.reduce_by_key(points, ["team"], "points").collect()} == {"red": 25, "blue": 11}


def test_cogroup_of_names_and_two_scores_each(spark):
    names = spark.createDataFrame([(41, "Mirela"), (57, "Okoro")], "id int, name string")
    scores = spark.createDataFrame([(57, 38), (41, 91), (57, 12), (41, 17)], "id int, score int")
    got = {r.id: (r.names, r.scores) for r in joins.cogroup(names, scores, "id", "name", "score", "names",
                                                            "scores").collect()}
    assert got == {41: (["Mirela"], [17, 91]), 57: (["Okoro"], [12, 38])}
