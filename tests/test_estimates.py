"""Queries whose answer is an estimate, a sample or a model: checked against exact
brute-force answers and held-out accuracy."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from marketlens.operators import catalog, customers, models
from marketlens.sources.tables import ShopTables


@pytest.fixture(scope="module")
def tables(spark):
    return ShopTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="module")
def odd(spark):
    return ShopTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))


def test_approx_distinct_persons_within_five_percent(odd):
    got = {r["customer_state"]: r["approx_persons"] for r in customers.approx_distinct_persons_by_state(odd.customers()).collect()}
    exact = {
        r["customer_state"]: r["n"]
        for r in odd.customers().groupBy("customer_state").agg(F.countDistinct("customer_unique_id").alias("n")).collect()
    }
    assert got.keys() == exact.keys()
    for state, n in exact.items():
        assert abs(got[state] - n) <= 0.05 * n


def _rank_ok(values, estimate, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_approx_price_quantiles_rank_error(tables):
    lines = (
        tables.items().dropDuplicates(["order_id", "order_item_id"]).where(F.col("price").isNotNull())
        .join(tables.products().select("product_id", "product_category_name"), "product_id")
    )
    values = {}
    for r in lines.select("product_category_name", "price").collect():
        values.setdefault(r[0], []).append(r[1])
    got = catalog.approx_price_quantiles_by_category(tables.items(), tables.products()).collect()
    assert {r[0] for r in got} == set(values)
    for r in got:
        vals = values[r["product_category_name"]]
        assert r["lines"] == len(vals)
        for col, q in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            assert _rank_ok(vals, r[col], q), (r, col)


def test_review_score_model_balanced_accuracy(tables):
    pred = models.review_score_model(tables.reviews(), tables.orders(), tables.items())
    truth = models.review_score_examples(tables.reviews(), tables.orders(), tables.items()).select(
        "review_id", "order_id", "low"
    )
    rates = {
        r["low"]: r["rate"]
        for r in pred.join(truth, ["review_id", "order_id"])
        .groupBy("low")
        .agg(F.avg(F.col("predicted_low").cast("double")).alias("rate"))
        .collect()
    }
    assert (rates[1.0] + 1 - rates[0.0]) / 2 >= 0.55


def test_models_score_in_a_session_that_has_observed_a_query(spark):
    small = ShopTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    spark.range(10).observe(Observation(), F.count(F.lit(1)).alias("n")).collect()
    assert models.churn_model(small.customers(), small.orders(), small.items()).collect()
    assert models.review_score_model(small.reviews(), small.orders(), small.items()).collect()
    assert models.review_text_low_score_classifier(small.reviews()).collect()


def test_late_delivery_model_auc(tables):
    pred = models.late_delivery_model(tables.orders(), tables.items(), tables.customers())
    truth = models.late_delivery_examples(tables.orders(), tables.items(), tables.customers()).select("order_id", "late")
    scored = pred.join(truth, "order_id")
    assert pred.where((F.col("p_late") < 0) | (F.col("p_late") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_late", labelCol="late").evaluate(scored)
    assert auc >= 0.65


def test_segments_cover_every_buyer(tables):
    rfm = customers.customer_rfm(tables.customers(), tables.orders(), tables.items())
    seg = models.customer_kmeans_segments(tables.customers(), tables.orders(), tables.items(), k=4)
    assert seg.count() == rfm.count()
    assert {r[0] for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}
    named = models.rfm_segments(tables.customers(), tables.orders(), tables.items())
    assert named.count() == rfm.count()
    assert named.where(F.col("r_score").isNull() | ~F.col("r_score").between(1, 5)).count() == 0


@pytest.mark.parametrize("segments", [models.customer_kmeans_segments, models.rfm_segments])
def test_segments_read_the_tables_once(spark, segments):
    """Neither fitting nor scoring repeats the pass over the customers."""
    # Forty made-up persons with one order of one line each.
    ids = spark.range(40)
    customer, order = F.format_string("c%d", "id").alias("customer_id"), F.format_string("o%d", "id").alias("order_id")
    persons = ids.select(customer, F.format_string("p%d", "id").alias("customer_unique_id"))
    bought = F.expr("timestamp_ntz'2018-01-01 00:00:00' + make_dt_interval(id)").alias("order_purchase_timestamp")
    sold = ids.select(order, customer, F.lit("delivered").alias("order_status"), bought)
    lines = ids.select(order, F.lit("1").alias("order_item_id"), (F.col("id") % 7 * 10.0).alias("price"))
    rows_read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    assert len(segments(persons.mapInArrow(counted, persons.schema), sold, lines).collect()) == 40
    assert rows_read.value == 40


def test_text_classifier_scores_every_held_out_review(tables):
    pred = models.review_text_low_score_classifier(tables.reviews(), test_share=0.3)
    rows = pred.collect()
    assert rows and all(0.0 <= r["p_low"] <= 1.0 for r in rows)
    assert all(r["predicted_low"] == (r["p_low"] > 0.5) for r in rows)
    # Held-out reviews come from a seeded hash split: the same call scores the same rows.
    again = models.review_text_low_score_classifier(tables.reviews(), test_share=0.3)
    assert sorted((r["review_id"], r["order_id"]) for r in again.collect()) == sorted(
        (r["review_id"], r["order_id"]) for r in rows
    )


def test_churn_model_scores_each_buyer_once(tables):
    pred = models.churn_model(tables.customers(), tables.orders(), tables.items())
    buyers = models.churn_features(tables.customers(), tables.orders(), tables.items(), models.AS_OF)
    assert pred.count() == buyers.count() == pred.select("customer_unique_id").distinct().count()
    assert pred.where((F.col("p_churn") < 0) | (F.col("p_churn") > 1)).count() == 0
