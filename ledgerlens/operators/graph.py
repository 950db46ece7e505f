"""Connected components, and groups of clients linked through shared accounts.

``components`` alternates two steps over edges stored as (larger id, smaller id). The first
points every node at its neighbour's smallest neighbour, which halves chains; the second
joins all smaller neighbours of a node to the smallest one. A chain of any length ends as a
star in a number of steps that grows with the logarithm of its length. Every step is a join
against one row per node, so a node with very many links is split by adaptive execution, and
ends in a checkpoint in the shared folder, from which later steps restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.workspace import shared_dir


def _parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("hi").agg(F.min("lo").alias("parent"))


def _step(edges: DataFrame) -> DataFrame:
    jump = (edges.join(_parents(edges).withColumnRenamed("hi", "lo"), "lo", "left")
            .select("hi", F.coalesce("parent", "lo").alias("lo")).distinct())
    parents = _parents(jump)
    others = (jump.join(parents, "hi").where(F.col("lo") != F.col("parent"))
              .select(F.col("lo").alias("hi"), F.col("parent").alias("lo")))
    return others.unionByName(parents.withColumnRenamed("parent", "lo")).distinct()


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node that has a link to another one; component is the
    smallest node reachable. Links with a null end and links of a node to itself count for
    nothing, repeated links once. A node without links has no row."""
    shared_dir(links.sparkSession)
    edges = (links.select(F.greatest(left, right).alias("hi"), F.least(left, right).alias("lo"))
             .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("hi") != F.col("lo")))
             .distinct().checkpoint())
    before, now = None, _signature(edges)
    while now != before:
        edges = _step(edges).checkpoint()
        before, now = now, _signature(edges)
    roots = edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)


def shared_account_groups(disp: DataFrame) -> DataFrame:
    """Per client: its group (smallest account id in its component) and the group's size.

    Clients of one account are linked through that account: each account's smallest client
    stands for it, so the graph holds clients only and grows with ``disp``."""
    held = disp.select("client_id", "account_id").dropna().distinct()
    first = held.groupBy("account_id").agg(F.min("client_id").alias("first_client"))
    linked = components(held.join(first, "account_id"), "client_id", "first_client")
    labelled = (held.join(linked.withColumnRenamed("node", "client_id"), "client_id", "left")
                .withColumn("component", F.coalesce("component", "client_id")))
    per_client = labelled.groupBy("component", "client_id").agg(
        F.min("account_id").alias("least"))
    accounts = labelled.groupBy("component", "account_id").agg(F.lit(1).alias("one"))
    sizes = (per_client.groupBy("component").agg(F.min("least").alias("group_id"),
                                                 F.count(F.lit(1)).alias("n_clients"))
             .join(accounts.groupBy("component").agg(F.count(F.lit(1)).alias("n_accounts")), "component"))
    return per_client.join(sizes, "component").select("client_id", "group_id", "n_accounts", "n_clients")
