"""Clients linked through shared devices, as connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathlens.functions.components import connected_components
from pathlens.session import checkpoint_dir
from pathlens.sources.readers import Inputs, union_hits


def client_visitor_edges(inputs: Inputs) -> DataFrame:
    return (
        union_hits(inputs.hit_parts)
        .where(F.col("client_id").isNotNull() & F.col("visitor_id").isNotNull())
        .select("client_id", "visitor_id")
        .distinct()
    )


def shared_device_components(inputs: Inputs) -> DataFrame:
    """Components of the client-visitor graph with at least two clients.

    Every client of a visitor id is linked to its smallest one, which keeps
    clients connected without listing the pairs of a busy visitor id.
    """
    checkpoint_dir(inputs.hits_pt1.sparkSession)
    edges = client_visitor_edges(inputs).checkpoint()
    least = edges.groupBy("visitor_id").agg(F.min("client_id").alias("least"))
    components = connected_components(edges.join(least, "visitor_id").select("client_id", "least"))
    labels = components.select(F.col("node").alias("client_id"), F.col("component").alias("label")).checkpoint()
    members = edges.join(labels, "client_id")
    sizes = members.groupBy("label").agg(
        F.count_distinct("client_id").alias("clients"), F.count_distinct("visitor_id").alias("visitors")
    )
    return (
        labels.join(sizes.where(F.col("clients") >= 2), "label")
        .select("client_id", F.col("label").alias("component_id"), "clients", "visitors")
    )
