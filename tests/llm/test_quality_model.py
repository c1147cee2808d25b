"""The model ranks documents it has not seen, and copes with missing labels and odd texts."""

import numpy as np
from pyspark.sql import functions as F

from logweave.llm import quality_model as qm
from tests.conftest import data_dir


def test_held_out_documents_are_ranked_right(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = qm.scored_documents(spark, folder).join(labels, "doc_id").where("held_out").collect()
    good = np.array([r.score for r in rows if r.quality == 1])
    bad = np.array([r.score for r in rows if r.quality == 0])
    assert np.mean(good[:, None] > bad[None, :]) > 0.98
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.97


def test_newton_reaches_the_minimum():
    draw = np.random.default_rng(1)
    rows = draw.normal(size=(500, 3))
    good = rows @ [2.0, -1.0, 0.0] + draw.logistic(size=500) > 0
    weights, passing = qm.fit(rows, good)
    assert weights[0] > 1 and weights[1] < -0.4 and abs(weights[2]) < 0.4
    assert abs(np.mean(rows @ weights >= passing) - good.mean()) < 0.01


def test_odd_rows_and_no_labels(spark):
    rows = [(1, None, 1), (2, "", None), (3, "a b", 7), (3, "a b", 7), (None, "x" * 50_000, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, _length int")
    measured = qm.measure(df)
    model = qm.train(measured.withColumn("label", F.lit(1)), "label")
    scores = [r.s for r in measured.select(model.score().alias("s")).collect()]
    assert len(scores) == 5 and all(abs(s - qm.THRESHOLD) < 1e-9 for s in scores)
    assert qm.train(measured.limit(0).withColumn("label", F.lit(1)), "label").passing == 0


def test_labels_are_sampled_within_the_bound(spark):
    docs = spark.range(5000).withColumnRenamed("id", "doc_id")
    labels = docs.where("doc_id % 2 = 0").withColumn("quality", F.lit(1))
    assert qm.with_labels(docs, labels, "doc_id").count() == 2500
    assert qm.with_labels(docs, labels, "doc_id", most_rows=500).count() == 2500


def test_every_pair_of_a_good_and_a_bad_row_counts(spark):
    draw = np.random.default_rng(3)
    rows = draw.normal(size=(900, len(qm.features())))
    good = rows[:, 0] - rows[:, 1] + draw.logistic(size=900) > 1
    weights, passing = qm.fit(rows, good)
    scale = rows.std(axis=0)
    gaps = ((rows[good][:, None] - rows[~good][None, :]) / scale).reshape(-1, rows.shape[1])
    slope = gaps.T @ (1 / (1 + np.exp(gaps @ (weights * scale)))) / len(gaps) - 0.001 * weights * scale
    assert abs(slope).max() < 1e-4
    assert abs(passing - np.quantile(rows @ weights, 1 - good.mean(), method="midpoint")) < 1e-9
    columns = [f"_{name}" for name in qm.features()]
    table = [(*map(float, row), int(label)) for row, label in zip(rows, good)]
    model = qm.train(spark.createDataFrame(table, [*columns, "label"]).repartition(5), "label")
    assert np.allclose([*model.weights.values(), model.passing], [*weights, passing], atol=1e-6)
