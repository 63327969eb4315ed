"""Identity resolution: cluster the accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.layers.current import CurrentView
from strata.operators.components import connected_components
from strata.operators.joins import lookup_join
from strata.sources.scratch import materialize

# Shorter numbers are placeholders such as "000", which would link unrelated accounts.
MIN_PHONE_DIGITS = 7


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster accounts transitively by email and phone; return each with its cluster's minimum id and size."""
    email = F.lower(F.trim("email"))
    phone = F.regexp_replace("phone", "[^0-9]", "")
    valid_contacts = F.array(
        F.when(email.rlike("(?s).@."), email),
        F.when(F.length(phone) >= MIN_PHONE_DIGITS, phone),
    )
    accounts = materialize(
        customers.select(
            "customer_id", F.array_compact(valid_contacts).alias("contacts")
        )
    )

    # Link each account to the minimum id that shares the contact. This needs one edge each instead of all pairs.
    account_contacts = accounts.select(
        "customer_id", F.explode("contacts").alias("contact")
    )
    contact_stats = account_contacts.groupBy("contact").agg(
        F.min("customer_id").alias("first_holder"), F.count("*").alias("holders")
    )
    edges = lookup_join(
        account_contacts, contact_stats.filter(F.col("holders") > 1), "contact", "inner"
    )
    components = connected_components(edges.select("customer_id", "first_holder")).toDF(
        "customer_id", "cluster_id"
    )

    members = accounts.join(components, "customer_id", "left")
    members = members.select(
        "customer_id", F.coalesce("cluster_id", "customer_id").alias("cluster_id")
    )
    cluster_sizes = components.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    return lookup_join(members, cluster_sizes, "cluster_id").fillna({"cluster_size": 1})


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link accounts that share an email or phone, directly or transitively, so each person is counted once."""
    return identity_clusters(CurrentView(spark, data_dir).customers)
