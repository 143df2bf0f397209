"""Payment failure prediction with Spark ML.

Examples are the current version of each payment whose status is exactly
``FAILED`` (label 1) or ``COMPLETED`` (label 0).  Features come from the
payment's own rows, its order's rows, lines and customer, and the order's
other payments' times and amounts, never from any status of a payment.
The model is a logistic regression over one-hot categories and numeric
features, trained on ids not divisible by five and scored on the rest, so
its mean predicted probability tracks the failure rate.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.expressions import datediff_minutes
from orderflow.operators.incremental import latest_per_key
from orderflow.operators.joins import hot_key_join, hot_keys
from orderflow.sources.store import TableStore

# Tie-break of a payment's current version, after updated_ts and etl_nr.
PAYMENT_RANK = ["updated_ts", "etl_nr", "payment_status", "payment_mode", "payment_amount", "payment_ts", "order_id"]
ORDER_RANK = ["updated_ts", "etl_nr", "order_status", "channel", "customer_id", "order_date", "created_ts"]

CATEGORIES = ["payment_mode", "channel", "order_status", "country_code", "pay_hour"]
NUMBERS = ["log_amount", "amount_ratio", "latency_min", "paid_before_order", "no_payment_ts", "versions",
           "order_payments", "payment_rank", "later_payments", "lines", "log_order_amount"]


def current_payments(payments: DataFrame) -> DataFrame:
    return latest_per_key(payments, "payment_id", PAYMENT_RANK)


def payment_features(customers: DataFrame, orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per current payment with features and, where known, a label."""
    current = current_payments(payments)
    versions = payments.groupBy("payment_id").agg(F.count(F.lit(1)).alias("versions"))
    w = Window.partitionBy("order_id").orderBy(F.col("payment_ts").asc_nulls_last(), "payment_id")
    siblings = current.select(
        "payment_id",
        F.count(F.lit(1)).over(Window.partitionBy("order_id")).alias("order_payments"),
        F.row_number().over(w).alias("payment_rank"),
    )
    order = latest_per_key(orders, "order_id", ORDER_RANK).select(
        "order_id", "customer_id", "channel", "order_status", F.col("created_ts").alias("order_created_ts"))
    customer = latest_per_key(
        customers.select("customer_id", "country_code", "updated_ts", "etl_nr"), "customer_id",
        ["updated_ts", "etl_nr", "country_code"]).select("customer_id", "country_code")
    lines = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("order_amount"))
    x = (current.join(versions, "payment_id").join(siblings, "payment_id")
         .join(order, "order_id", "left").join(lines, "order_id", "left"))
    x = hot_key_join(x, customer, "customer_id", "left", hot=hot_keys(orders, "customer_id"))
    latency = datediff_minutes("order_created_ts", "payment_ts")
    amount = F.col("payment_amount").cast("double")
    order_amount = F.col("order_amount").cast("double")
    return x.select(
        "payment_id",
        F.when(F.col("payment_status") == "FAILED", 1.0).when(F.col("payment_status") == "COMPLETED", 0.0).alias("label"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("?")).alias(c) for c in ["payment_mode", "channel", "order_status",
                                                                             "country_code"]],
        F.coalesce(F.hour("payment_ts").cast("string"), F.lit("?")).alias("pay_hour"),
        F.log1p(F.greatest(F.coalesce(amount, F.lit(0.0)), F.lit(0.0))).alias("log_amount"),
        F.coalesce(amount / F.when(order_amount > 0, order_amount), F.lit(0.0)).alias("amount_ratio"),
        F.coalesce(F.signum(latency) * F.log1p(F.abs(latency)), F.lit(0.0)).alias("latency_min"),
        F.coalesce((latency < 0).cast("double"), F.lit(0.0)).alias("paid_before_order"),
        F.col("payment_ts").isNull().cast("double").alias("no_payment_ts"),
        F.col("versions").cast("double"),
        F.col("order_payments").cast("double"),
        F.col("payment_rank").cast("double"),
        (F.col("order_payments") - F.col("payment_rank")).cast("double").alias("later_payments"),
        F.coalesce(F.col("lines").cast("double"), F.lit(0.0)).alias("lines"),
        F.log1p(F.greatest(F.coalesce(order_amount, F.lit(0.0)), F.lit(0.0))).alias("log_order_amount"),
    )


def _pipeline() -> Pipeline:
    idx = StringIndexer(inputCols=CATEGORIES, outputCols=[f"{c}_i" for c in CATEGORIES], handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORIES], outputCols=[f"{c}_v" for c in CATEGORIES],
                        handleInvalid="keep")
    num = VectorAssembler(inputCols=NUMBERS, outputCol="num")
    scaled = StandardScaler(inputCol="num", outputCol="num_s")
    features = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORIES] + ["num_s"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001)
    return Pipeline(stages=[idx, ohe, num, scaled, features, lr])


def payment_failure_scores(customers: DataFrame, orders: DataFrame, items: DataFrame, payments: DataFrame,
                           store: TableStore, holdout_modulus: int = 5) -> DataFrame:
    """Train on labelled payments with ``payment_id % holdout_modulus != 0``
    and return ``(payment_id, p_failed)`` for the held-out labelled ones.
    The examples are stored once, as every step of the fit reads them. The model is stored
    too: read back, it no longer holds its training summary, which Spark cannot send to
    tasks in a session that has observed metrics."""
    examples = store.write("payment_examples", payment_features(customers, orders, items, payments).filter(
        F.col("label").isNotNull()))
    test = F.col("payment_id") % holdout_modulus == 0
    path = f"{store.root}/payment_failure_model-{uuid.uuid4().hex}"
    _pipeline().fit(examples.filter(~test)).save(path)
    model = PipelineModel.load(path)
    scored = model.transform(examples.filter(test))
    return scored.select("payment_id", vector_to_array("probability")[1].alias("p_failed"))
