"""Links between users through shared source addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelog.functions.columns import address_key
from gatelog.functions.ip import canonical_ip
from gatelog.operators.logins import succeeded


def canonical_ip_addresses(logs: DataFrame) -> DataFrame:
    """Each distinct raw address with its canonical text and IP version.

    The parser runs once per distinct raw value, after a partially
    aggregated distinct.
    """
    raws = logs.select(F.col("ip_address").alias("raw")).distinct()
    return raws.select("raw", canonical_ip("raw").alias("c")).select(
        "raw", "c.canonical", "c.version")


def success_memberships(logs: DataFrame, crowd: int) -> DataFrame:
    """Distinct (user_id, address key) of successes, without crowd addresses.

    An address with more than ``crowd`` distinct successful users is
    dropped; the crowd count is a partially aggregated group-by.
    """
    pairs = (logs.where(succeeded() & F.col("user_id").isNotNull())
             .select("user_id", address_key("ip_address").alias("ip")).distinct())
    small = pairs.groupBy("ip").agg(F.count("*").alias("n")).where(F.col("n") <= crowd)
    return pairs.join(small.select("ip"), "ip", "left_semi")


def shared_ip_accounts(logs: DataFrame, crowd: int = 50) -> DataFrame:
    """Pairs of users with successes from a common non-crowd address.

    The crowd limit bounds the pairs per address at crowd * (crowd - 1) / 2.
    """
    m = success_memberships(logs, crowd)
    a = m.select("ip", F.col("user_id").alias("user_a"))
    b = m.select("ip", F.col("user_id").alias("user_b"))
    return (a.join(b, "ip").where(F.col("user_a") < F.col("user_b"))
            .groupBy("user_a", "user_b").agg(F.count("*").alias("shared_ips")))


def ip_user_components(logs: DataFrame, crowd: int = 50) -> DataFrame:
    """Connected components of users linked by common successful addresses.

    Min-label propagation on the bipartite user-address graph: addresses
    take the smallest label of their users, users the smallest label of
    their addresses and then the label of that label (pointer jumping),
    until no label changes. User pairs are never built. Each round's labels
    are checkpointed to keep the plan short.
    """
    m = success_memberships(logs, crowd).checkpoint(eager=True)
    nodes = (logs.where(succeeded() & F.col("user_id").isNotNull())
             .select("user_id").distinct())
    labels = nodes.select("user_id", F.col("user_id").alias("label")).checkpoint(eager=True)
    while True:
        ip_label = m.join(labels, "user_id").groupBy("ip").agg(F.min("label").alias("l"))
        offered = m.join(ip_label, "ip").groupBy("user_id").agg(F.min("l").alias("l"))
        hop = (labels.join(offered, "user_id", "left")
               .select("user_id", F.least("label", F.coalesce("l", "label")).alias("label"),
                       F.col("label").alias("_old")))
        # Pointer jumping: also take the label of one's label, which halves
        # the remaining distance each round.
        parents = hop.select(F.col("user_id").alias("label"), F.col("label").alias("_pl"))
        nxt = (hop.join(parents, "label", "left")
               .select("user_id", F.least("label", F.coalesce("_pl", "label")).alias("label"),
                       "_old")
               .withColumn("_moved", F.col("label") < F.col("_old")).drop("_old")
               .checkpoint(eager=True))
        if nxt.where("_moved").isEmpty():
            break
        labels = nxt.drop("_moved")
    labels = labels.select("user_id", "label")
    sizes = labels.groupBy("label").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "label").select(
        "user_id", F.col("label").alias("component_id"), "component_size")
