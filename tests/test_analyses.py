"""Customer clusters, the payment-failure model and the revenue forecast."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from orderflow import jobs
from orderflow.operators.clusters import customer_clusters
from orderflow.operators.forecast import daily_realized, revenue_forecast
from orderflow.operators.model import current_payments
from orderflow.sources.raw import RawTables
from orderflow.sources.store import TableStore


def _union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_email = {}
    for cid, email in rows:
        e = (email or "").strip().lower()
        if e:
            by_email.setdefault(e, set()).add(cid)
    for ids in by_email.values():
        ids = sorted(ids)
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return sorted((c, min(g), len(g)) for g in groups.values() if len(g) > 1 for c in g)


def test_clusters_equal_union_find(spark, data_dir):
    customers = RawTables.load(spark, f"{data_dir}/sf0.01").customers
    got = sorted(tuple(r) for r in jobs.duplicate_customer_clusters(spark, f"{data_dir}/sf0.01").collect())
    assert got == _union_find_clusters(customers.select("customer_id", "email_id").collect())


def test_clusters_chain_across_versions(spark):
    # Made-up customers: 1 and 2 share an email, 2's later version shares another with 3.
    rows = [(1, " A@x.com"), (2, "a@x.com "), (2, "b@y.com"), (3, "B@Y.COM"), (4, None), (5, ""), (6, "c@z.com")]
    df = spark.createDataFrame(rows, "customer_id long, email_id string")
    out = sorted(tuple(r) for r in customer_clusters(df, TableStore(spark, tempfile.mkdtemp())).collect())
    assert out == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]


def test_clusters_follow_long_chains(spark):
    # Made-up customers: each shares one email with the next; tabs and blanks around emails do not count.
    rows = [(i, f"{i}@x") for i in range(1000)] + [(i + 1, f"\t{i}@X ") for i in range(999)]
    df = spark.createDataFrame(rows, "customer_id long, email_id string")
    out = customer_clusters(df, TableStore(spark, tempfile.mkdtemp()))
    assert {tuple(r)[1:] for r in out.collect()} == {(0, 1000)} and out.count() == 1000


def test_failure_model_quality(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    seen = Observation()  # scoring must also work in a session that has observed metrics
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    scores = jobs.payment_failure_model(spark, folder)
    payments = RawTables.load(spark, folder).payments
    labels = current_payments(payments).filter(F.col("payment_status").isin("FAILED", "COMPLETED")).select(
        "payment_id", (F.col("payment_status") == "FAILED").cast("double").alias("label"))
    joined = scores.join(labels, "payment_id")
    n = joined.count()
    assert n == labels.filter(F.col("payment_id") % 5 == 0).count() and n >= 1000
    assert joined.filter((F.col("p_failed") < 0) | (F.col("p_failed") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_failed", labelCol="label").evaluate(joined)
    mean_p, rate = joined.agg(F.avg("p_failed"), F.avg("label")).first()
    assert auc >= 0.62 and abs(mean_p - rate) <= 0.03


def test_forecast_of_held_out_weeks(spark, data_dir):
    """Closer than each weekday's average, where a day has enough orders to tell."""
    fact = jobs.order_line_fact(spark, f"{data_dir}/sf0.1")
    actual = {r.order_date: float(r.amount) for r in daily_realized(fact).collect()}
    days = sorted(actual)
    error = plain = 0.0
    for back in (28, 56, 84, 112):
        start = days[-1] - dt.timedelta(days=back - 1)
        past = [d for d in days if d < start]
        for r in revenue_forecast(fact.filter(F.col("order_date") < start), start).collect():
            same_day = [actual[d] for d in past if d.weekday() == r.forecast_date.weekday()]
            error += abs(float(r.forecast_amount) - actual[r.forecast_date])
            plain += abs(sum(same_day) / len(same_day) - actual[r.forecast_date])
    assert error < plain, (error, plain)


def test_forecast_shape(spark, data_dir):
    out = jobs.order_revenue_forecast(spark, f"{data_dir}/sf0.01").collect()
    assert len(out) == 28
    dates = [r.forecast_date for r in out]
    assert len(set(dates)) == 28 and all(r.forecast_amount >= 0 for r in out)
