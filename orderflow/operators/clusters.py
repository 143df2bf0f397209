"""Customer ids that belong to one person or business.

Ids are linked when any of their rows share a normalised email (white space trimmed,
lower-cased; NULL or empty links nothing), and clusters are the connected
components of those links.  All ids of an email are tied to its least id, so a
hot email gives one link per id and no pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators.components import connected_components
from orderflow.sources.store import TableStore


def email_links(customers: DataFrame) -> DataFrame:
    """Pairs of a customer id and the least id that shares an email with it."""
    email = F.lower(F.regexp_replace("email_id", r"(?U)^\s+|\s+$", ""))
    pairs = customers.select("customer_id", email.alias("email")).filter(
        F.col("customer_id").isNotNull() & F.col("email").isNotNull() & (F.col("email") != "")).distinct()
    least = pairs.groupBy("email").agg(F.min("customer_id").alias("least_id"))
    return pairs.join(least, "email").where("customer_id != least_id").select("customer_id", "least_id")


def customer_clusters(customers: DataFrame, store: TableStore) -> DataFrame:
    """One row per id in a cluster of two or more: ``customer_id``,
    ``cluster_id`` (least id of the cluster) and ``cluster_size``."""
    found = store.write("clusters", connected_components(
        email_links(customers), lambda edges: store.write("cluster_edges", edges)))
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return found.join(sizes, "component").select(
        F.col("node").alias("customer_id"), F.col("component").alias("cluster_id"), F.col("cluster_size").cast("long"))
