"""Models on purchase history, built with Spark ML so training and scoring run
on the cluster: customer segments, review and delivery predictions, churn.

Features are assembled with DataFrame aggregations over the exports; pipelines use
``VectorAssembler``, ``StandardScaler`` and Spark's estimators.  Time-based splits
(train on purchases before a date, score those after) keep every prediction honest.
Examples are stored before a model is fitted, so its passes over them repeat no join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    OneHotEncoder,
    QuantileDiscretizer,
    RegexTokenizer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.predicates import is_completed_delivery
from marketlens.functions.text import WORD_PATTERN
from marketlens.functions.timecols import days_between, hours_between, lit_ntz
from marketlens.operators.churn import AS_OF, PERSON
from marketlens.operators.customers import customer_rfm, person_orders
from marketlens.operators.lines import distinct_lines
from marketlens.operators.orders import current_order_rows
from marketlens.session import cut_lineage, run_folder
from marketlens.sources.tables import ShopTables

SPLIT_DATE = dt.date(2018, 3, 1)


def _p1(col: str = "probability"):
    return vector_to_array(F.col(col))[1]


def _class_weights(df: DataFrame, label: str) -> DataFrame:
    """Weights that give both classes equal total weight (a two-row aggregate)."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    weights = {k: total / (2.0 * v) for k, v in counts.items() if v}
    expr = F.lit(1.0)
    for k, w in weights.items():
        expr = F.when(F.col(label) == F.lit(k), F.lit(w)).otherwise(expr)
    return df.withColumn("weight", expr)


def _fit_and_store(pipeline: Pipeline, train: DataFrame, job: str) -> PipelineModel:
    """Fit ``pipeline``, save the model in the shared folder and return the saved one.

    A logistic regression fresh from training keeps a summary that refers to the
    session, and tasks would have to carry it along.  That fails as soon as any query
    of the session has used ``DataFrame.observe``; a model read from disk has no summary.
    """
    path = f"{run_folder(train.sparkSession, job)}/model"
    pipeline.fit(train).write().save(path)
    return PipelineModel.load(path)


# ---------------------------------------------------------------- segments


def customer_kmeans_segments(
    customers: DataFrame, orders: DataFrame, items: DataFrame, k: int = 4, seed: int = 42
) -> DataFrame:
    """Cluster persons by recency, log frequency and log money spent (standardised)."""
    rfm = cut_lineage(customer_rfm(customers, orders, items)).withColumns(
        {"_f": F.log1p("frequency"), "_m": F.log1p("monetary")}
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["recency_days", "_f", "_m"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(rfm)
    return model.transform(rfm).select(
        PERSON, F.col("segment").cast("int").alias("segment"), "recency_days", "frequency", "monetary"
    )


def run_customer_kmeans_segments(spark, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return customer_kmeans_segments(t.customers(), t.orders(), t.items())


def rfm_segments(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Recency, frequency and money quintile scores (5 best) and a segment name.

    Quintile boundaries come from Spark's approximate quantiles, a bounded summary,
    so scoring is a plain per-row bucketing.
    """
    rfm = cut_lineage(customer_rfm(customers, orders, items)).withColumn(
        "_neg_recency", -F.col("recency_days").cast("double")
    )
    buckets = [
        QuantileDiscretizer(numBuckets=5, inputCol=c, outputCol=f"_{n}", relativeError=0.001, handleInvalid="keep")
        for c, n in [("_neg_recency", "r"), ("frequency", "f"), ("monetary", "m")]
    ]
    scored = Pipeline(stages=buckets).fit(rfm).transform(rfm)
    r, f, m = [(F.col(f"_{n}") + 1).cast("int") for n in "rfm"]
    segment = (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "champions")
        .when((r >= 3) & (f >= 3), "loyal")
        .when((r >= 4) & (f <= 2), "new")
        .when((r <= 2) & (f >= 3), "at_risk")
        .when((r <= 2) & (m >= 4), "cant_lose")
        .when(r <= 1, "lost")
        .otherwise("needs_attention")
    )
    return scored.select(
        PERSON, "recency_days", "frequency", "monetary",
        r.alias("r_score"), f.alias("f_score"), m.alias("m_score"), segment.alias("segment"),
    )


def run_rfm_segments(spark, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return rfm_segments(t.customers(), t.orders(), t.items())


# ---------------------------------------------------------------- order features


def order_basket_features(items: DataFrame) -> DataFrame:
    """Per order: lines, distinct sellers and products, goods value and freight."""
    return (
        distinct_lines(items)
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.countDistinct("seller_id").alias("n_sellers"),
            F.countDistinct("product_id").alias("n_products"),
            F.coalesce(F.sum("price"), F.lit(0.0)).alias("goods"),
            F.coalesce(F.sum("freight_value"), F.lit(0.0)).alias("freight"),
        )
        .withColumn("freight_share", F.col("freight") / (F.col("goods") + F.col("freight") + F.lit(1.0)))
    )


BASKET_FEATURES = ["n_lines", "n_sellers", "n_products", "goods", "freight", "freight_share"]


def _filled(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.fillna(0.0, subset=cols)


# ---------------------------------------------------------------- review score


def review_score_examples(reviews: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per (review_id, order_id) with a score on a delivered order: label
    ``low`` (score 2 or less) and delivery and basket features."""
    delivered = current_order_rows(orders.where(is_completed_delivery()))
    start = "order_purchase_timestamp"
    order_feats = delivered.select(
        "order_id",
        F.col(start).alias("purchased"),
        days_between(start, "order_delivered_customer_date").alias("delivery_days"),
        days_between("order_estimated_delivery_date", "order_delivered_customer_date").alias("late_days"),
        days_between(start, "order_estimated_delivery_date").alias("promised_days"),
        hours_between(start, "order_approved_at").alias("approve_hours"),
        days_between(start, "order_delivered_carrier_date").alias("carrier_days"),
        (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).cast("double").alias("late"),
    )
    labels = (
        reviews.where(F.col("review_score").isNotNull())
        .groupBy("review_id", "order_id")
        .agg(F.min("review_score").alias("score"))
        .select("review_id", "order_id", (F.col("score") <= 2).cast("double").alias("low"))
    )
    feats = labels.join(order_feats, "order_id").join(order_basket_features(items), "order_id", "left")
    return _filled(feats, REVIEW_FEATURES)


REVIEW_FEATURES = [
    "delivery_days", "late_days", "promised_days", "approve_hours", "carrier_days", "late", *BASKET_FEATURES,
]
# Delivery against the promise drives low scores; basket facts only add noise.
REVIEW_MODEL_FEATURES = ["late_days", "late", "delivery_days", "promised_days"]


def review_score_model(
    reviews: DataFrame, orders: DataFrame, items: DataFrame, split: dt.date = SPLIT_DATE
) -> DataFrame:
    """Predict low reviews of orders bought on or after ``split`` from earlier ones.

    Classes are weighted to equal total weight, so the 0.5 threshold balances
    recall on low and on other reviews.
    """
    examples = cut_lineage(review_score_examples(reviews, orders, items))
    train = _class_weights(examples.where(F.col("purchased") < lit_ntz(split)), "low")
    test = examples.where(F.col("purchased") >= lit_ntz(split))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=REVIEW_MODEL_FEATURES, outputCol="features", handleInvalid="keep"),
            LogisticRegression(labelCol="low", featuresCol="features", weightCol="weight", maxIter=100),
        ]
    )
    model = _fit_and_store(pipeline, train, "review_score_model")
    return model.transform(test).select(
        "review_id", "order_id", (F.col("prediction") == 1.0).alias("predicted_low")
    )


def run_review_score_model(spark, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return review_score_model(t.reviews(), t.orders(), t.items())


# ---------------------------------------------------------------- late delivery


def late_delivery_examples(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders with label ``late`` and features known at purchase time."""
    delivered = current_order_rows(orders.where(is_completed_delivery()))
    start = F.col("order_purchase_timestamp")
    base = delivered.select(
        "order_id",
        "customer_id",
        start.alias("purchased"),
        (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).cast("double").alias("late"),
        days_between("order_purchase_timestamp", "order_estimated_delivery_date").alias("promised_days"),
        F.month(start).cast("double").alias("month"),
        F.dayofweek(start).cast("double").alias("weekday"),
        F.hour(start).cast("double").alias("hour"),
    )
    # Without an estimated date there is no label.
    base = base.where(F.col("late").isNotNull())
    states = customers.select("customer_id", "customer_state").dropDuplicates(["customer_id"])
    feats = base.join(order_basket_features(items), "order_id", "left").join(states, "customer_id", "left")
    return _filled(feats, BASKET_FEATURES).fillna("unknown", subset=["customer_state"])


LATE_FEATURES = ["promised_days", "month", "weekday", "hour", *BASKET_FEATURES]


def late_delivery_model(
    orders: DataFrame, items: DataFrame, customers: DataFrame, split: dt.date = SPLIT_DATE
) -> DataFrame:
    """Probability that an order arrives after its estimated date, for orders
    bought on or after ``split``, learnt from earlier ones."""
    examples = late_delivery_examples(orders, items, customers)
    train = examples.where(F.col("purchased") < lit_ntz(split))
    test = examples.where(F.col("purchased") >= lit_ntz(split))
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="customer_state", outputCol="_state", handleInvalid="keep"),
            OneHotEncoder(inputCols=["_state"], outputCols=["_state_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=[*LATE_FEATURES, "_state_vec"], outputCol="features", handleInvalid="keep"),
            GBTClassifier(labelCol="late", featuresCol="features", maxDepth=4, maxIter=40, seed=3),
        ]
    )
    model = pipeline.fit(train)
    return model.transform(test).select("order_id", _p1().alias("p_late"))


def run_late_delivery_model(spark, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return late_delivery_model(t.orders(), t.items(), t.customers())


# ---------------------------------------------------------------- review text


def review_text_low_score_classifier(reviews: DataFrame, test_share: float = 0.2, seed: int = 17) -> DataFrame:
    """Tell low-score (1 or 2) reviews from their comment text.

    Words (as in the word counts) are hashed into term frequencies, weighted by
    IDF and fed to a logistic regression.  Reviews are split by a seeded hash of
    their id; the held-out ones are scored.
    """
    texts = (
        reviews.where(F.col("review_score").isNotNull() & F.col("review_comment_message").isNotNull())
        .select(
            "review_id",
            "order_id",
            F.concat_ws(" ", "review_comment_title", "review_comment_message").alias("text"),
            (F.col("review_score") <= 2).cast("double").alias("low"),
        )
        .dropDuplicates(["review_id", "order_id", "text"])
    )
    bucket = (F.abs(F.xxhash64(F.lit(seed), "review_id")) % 1000) / 1000.0
    train = _class_weights(texts.where(bucket >= test_share), "low")
    test = texts.where(bucket < test_share)
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="_words", pattern=WORD_PATTERN, gaps=False, toLowercase=True),
            HashingTF(inputCol="_words", outputCol="_tf", numFeatures=1 << 18),
            IDF(inputCol="_tf", outputCol="features", minDocFreq=2),
            LogisticRegression(labelCol="low", weightCol="weight", regParam=0.01, maxIter=50),
        ]
    )
    model = _fit_and_store(pipeline, train, "review_text_model")
    return model.transform(test).select(
        "review_id", "order_id", "low", _p1().alias("p_low"), (F.col("prediction") == 1.0).alias("predicted_low")
    )


def run_review_text_low_score_classifier(spark, data_dir: str) -> DataFrame:
    return review_text_low_score_classifier(ShopTables(spark, data_dir).reviews())


# ---------------------------------------------------------------- churn


def churn_features(customers: DataFrame, orders: DataFrame, items: DataFrame, at: dt.date, horizon_days: int = 30):
    """Persons with a delivered purchase before ``at``: history features, and
    ``churned`` = no delivered purchase in [at, at + horizon)."""
    po = person_orders(customers, orders)
    cut = lit_ntz(at)
    spend = distinct_lines(items).groupBy("order_id").agg(F.sum("price").alias("spend"))
    past = po.where(F.col("order_purchase_timestamp") < cut).join(spend, "order_id", "left")
    feats = past.groupBy(PERSON).agg(
        F.datediff(F.lit(at), F.to_date(F.max("order_purchase_timestamp"))).cast("double").alias("recency"),
        F.datediff(F.lit(at), F.to_date(F.min("order_purchase_timestamp"))).cast("double").alias("tenure"),
        F.countDistinct("order_id").cast("double").alias("orders"),
        F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spent"),
    )
    future = (
        po.where((F.col("order_purchase_timestamp") >= cut)
                 & (F.col("order_purchase_timestamp") < lit_ntz(at + dt.timedelta(days=horizon_days))))
        .select(PERSON)
        .distinct()
        .withColumn("_bought", F.lit(1.0))
    )
    return feats.join(future, PERSON, "left").withColumn("churned", 1.0 - F.coalesce("_bought", F.lit(0.0)))


CHURN_FEATURES = ["recency", "tenure", "orders", "spent"]


def churn_model(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    as_of: dt.date = AS_OF,
    horizon_days: int = 30,
    train_at: dt.date = dt.date(2018, 6, 1),
) -> DataFrame:
    """Probability that each person buys nothing in the ``horizon_days`` after
    ``as_of``, learnt from what happened after ``train_at``."""
    train = _class_weights(cut_lineage(churn_features(customers, orders, items, train_at, horizon_days)), "churned")
    score = cut_lineage(churn_features(customers, orders, items, as_of, horizon_days))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=CHURN_FEATURES, outputCol="features"),
            LogisticRegression(labelCol="churned", weightCol="weight", maxIter=50),
        ]
    )
    model = _fit_and_store(pipeline, train, "churn_model")
    return model.transform(score).select(
        PERSON, _p1().alias("p_churn"), (F.col("prediction") == 1.0).alias("predicted_churn"), "churned"
    )


def run_churn_model(spark, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return churn_model(t.customers(), t.orders(), t.items())
