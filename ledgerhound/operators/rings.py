"""Fraud ring detection: connected components of accounts linked by fraudulent transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.arrays import explode_records
from ledgerhound.functions.scalars import is_fraud
from ledgerhound.operators.graphs import connected_components, with_component_leader
from ledgerhound.operators.joins import lookup_join
from ledgerhound.schema import RECIPIENT, SENDER
from ledgerhound.session import materialize


def find_rings(transactions: DataFrame) -> DataFrame:
    """Return each account involved in fraud with its ring's ID (smallest account name), account count and fraud count."""
    edges = materialize(
        transactions.filter(
            is_fraud() & (F.col(SENDER) != "") & (F.col(RECIPIENT) != "")
        )
        .groupBy(F.col(SENDER).alias("node"), F.col(RECIPIENT).alias("neighbour"))
        .count()
    )
    endpoints = [
        {"node": F.col("node"), "sent": F.col("count")},
        {"node": F.col("neighbour"), "sent": 0},
    ]
    accounts = (
        edges.select(explode_records(endpoints))
        .groupBy("node")
        .agg(F.sum("sent").alias("sent"))
    )
    members = materialize(
        with_component_leader(accounts, connected_components(edges), "node")
    )
    rings = members.groupBy("leader").agg(
        F.min("node").alias("ring_id"),
        F.count("*").alias("ring_accounts"),
        F.sum("sent").alias("ring_frauds"),
    )
    return lookup_join(members, materialize(rings), ["leader"]).select(
        F.col("node").alias("account"), "ring_id", "ring_accounts", "ring_frauds"
    )
