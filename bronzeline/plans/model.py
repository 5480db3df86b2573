"""Churn classifier over customer attributes, trained and scored with Spark ML.

Customers are the ids of the current status table; the label is whether any
of their current status rows has churn_value 1.  Features: contract,
tenure, monthly charge and internet type of the latest services quarter, age
from current demographics and mean satisfaction score of the current status
rows.  Customers whose trimmed id ends in A-E are held out for testing; the
model learns from the others only.  Training and scoring are distributed
(gradient-boosted trees on a feature vector), nothing is collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzeline.functions import rules
from bronzeline.session import shared_root
from bronzeline.plans.current import (
    demographics_current,
    latest_services,
    status_current_by_quarter,
)
from bronzeline.sources.landing import services_lines

CATEGORICAL = ["contract", "internet_type"]
NUMERIC = ["tenure_in_months", "monthly_charge", "age", "mean_satisfaction"]
HELD_OUT_SUFFIX = r"[A-E]$"
# Fitting runs some three hundred short stages, whose time goes to starting tasks when these hold few customers.
CUSTOMERS_PER_TASK = 250_000


def churn_features(spark: SparkSession, root: str) -> DataFrame:
    """One row per status customer: id, label, test flag and raw features (NULL when missing)."""
    st = status_current_by_quarter(spark, root)
    labels = st.groupBy("customer_id").agg(
        F.coalesce(F.max(F.col("churn_value") == 1), F.lit(False)).alias("churned"),
        F.avg("satisfaction_score").alias("mean_satisfaction"))
    latest = latest_services(services_lines(spark, root)).select(
        "customer_id", rules.normalised_text("contract").alias("contract"),
        rules.normalised_text("internet_type").alias("internet_type"), "tenure_in_months", "monthly_charge")
    demo = demographics_current(spark, root).select("customer_id", "age")
    feats = labels.join(latest, "customer_id", "left").join(demo, "customer_id", "left")
    return feats.withColumn("in_test", F.col("customer_id").rlike(HELD_OUT_SUFFIX))


def churn_pipeline() -> Pipeline:
    """Impute, index and encode the features, then fit gradient-boosted trees."""
    stages = []
    for c in CATEGORICAL:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep"))
    stages.append(OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                                outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep"))
    stages.append(Imputer(inputCols=[f"{c}_d" for c in NUMERIC], outputCols=[f"{c}_f" for c in NUMERIC],
                          strategy="median"))
    missing = [f"{c}_missing" for c in NUMERIC]
    stages.append(VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + [f"{c}_f" for c in NUMERIC]
                                  + missing, outputCol="features"))
    stages.append(GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=7))
    return Pipeline(stages=stages)


def _prepare(feats: DataFrame) -> DataFrame:
    out = feats.withColumn("label", F.col("churned").cast("double"))
    for c in NUMERIC:
        out = out.withColumn(f"{c}_d", F.col(c).cast("double"))
        out = out.withColumn(f"{c}_missing", F.col(c).isNull().cast("double"))
    return out


def training_rows(data: DataFrame) -> DataFrame:
    """Label and features of all customers outside the test split, in as few tasks as their number allows."""
    tasks = max(data.sparkSession.sparkContext.defaultParallelism, -(-data.count() // CUSTOMERS_PER_TASK))
    used = ["label", *CATEGORICAL, *[f"{c}_{kind}" for c in NUMERIC for kind in ("d", "missing")]]
    return data.where(~F.col("in_test")).select(*used).coalesce(tasks)


def churn_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Train on customers outside the test split and give every labelled customer a churn probability.

    The feature table is checkpointed to the shared checkpoint folder once, so
    the several passes of fitting reuse it instead of rebuilding the current
    tables, and a lost executor recomputes from it rather than from raw data.
    """
    shared_root(spark)
    data = _prepare(churn_features(spark, root)).checkpoint()
    training = training_rows(data).persist()
    model = churn_pipeline().fit(training)
    training.unpersist()
    scored = model.transform(data)
    return scored.select("customer_id", "churned", "in_test",
                         vector_to_array("probability")[1].alias("churn_probability"))


def held_out_auc(scores: DataFrame) -> float:
    """Area under the ROC curve of the held-out customers' probabilities."""
    test = scores.where(F.col("in_test")).select(F.col("churned").cast("double").alias("label"),
                                                 F.col("churn_probability").alias("score"))
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                         metricName="areaUnderROC").evaluate(test)
