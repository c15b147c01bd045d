"""Questions about the whole book of policies, asked of the raw transaction extract:
which policies are in force each month, which transactions share a history, and which
transaction types no lifecycle command exists for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import policy as P
from quarry.operators.links import connected_components
from quarry.operators.policy import route_rows, was_issued

KNOWN_TYPES = (P.NEW_BUSINESS, P.RENEWAL, P.ENDORSEMENT, P.CANCELLATION)


def unknown_types(txns: DataFrame, id_lists: DataFrame) -> DataFrame:
    """Transaction types of policies that no lifecycle command exists for, with how many
    transactions and policies have them and the first line that does.

    Only rows that a run would process count; types are compared exactly, so ``Renewal`` is unknown.
    """
    rows = route_rows(txns, id_lists).where(F.col("outcome") == "processed")
    rows = rows.withColumn("policyBase", P.policy_base(F.col("policyNum")))
    unknown = rows.where((F.col("policyBase") != "") & ~F.col("transType").isin(*KNOWN_TYPES))
    return unknown.groupBy("transType").agg(
        F.count_distinct("portalId").alias("transactions"),
        F.count_distinct("policyBase").alias("policies"),
        F.min("rowSeq").alias("firstRow"),
    )


def in_force(txns: DataFrame) -> DataFrame:
    """Policies covered on the first day of each month, by line of business.

    Issued new business and renewals cover their policy from the effective date up to the
    expiry date; an issued cancellation ends every cover that includes its date. Overlapping
    covers and repeated rows count once. A policy's cancellation dates travel as one
    array, which the calendar bounds, so covers and cancellations are never paired up.
    """
    issued = txns.where(was_issued()).withColumn("policyBase", P.policy_base(F.col("policyNum"))).where("policyBase != ''")
    opens = F.col("transType").isin(P.NEW_BUSINESS, P.RENEWAL)
    covers = issued.where(opens).select(
        "policyBase", "LOB", P.date_value(F.col("effDate")).alias("start"), P.date_value(F.col("expDate")).alias("stop")
    )
    ended = issued.where(F.col("transType") == P.CANCELLATION).select("policyBase", P.date_value(F.col("cancelEffDate")).alias("day"))
    ended = ended.groupBy("policyBase").agg(F.collect_set("day").alias("days"))
    covers = covers.where("start < stop").distinct().join(ended, "policyBase", "left")
    cut = F.array_min(F.filter("days", lambda day: (day >= F.col("start")) & (day < F.col("stop"))))
    first = F.trunc(F.date_add("start", -1), "month")
    covers = covers.select("policyBase", "LOB", F.add_months(first, 1).alias("first"), F.date_add(F.coalesce(cut, "stop"), -1).alias("last"))
    months = covers.where("first <= last").select(
        "policyBase", "LOB", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    return months.groupBy("month", "LOB").agg(F.count_distinct("policyBase").alias("policies"))


def histories(txns: DataFrame) -> DataFrame:
    """``(portalId, history, ids, policies)`` for each transaction id.

    Ids belong to one history if rows of theirs share a policy base or name each other as the
    previous transaction, directly or through other ids. ``history`` is its smallest id, ``ids``
    and ``policies`` count its ids and policy bases. Policy bases are nodes of the link
    table themselves, so a policy with very many transactions makes one link for each, not pairs.
    """
    rows = txns.where("portalId != ''").select("portalId", "prevPortalId", P.policy_base(F.col("policyNum")).alias("base"))
    ids = rows.select("portalId").distinct()
    # The first character keeps ids and bases apart, and lets every id sort before every base.
    as_id, as_base = (lambda c: F.concat(F.lit("0"), c)), (lambda c: F.concat(F.lit("1"), c))
    in_policy = rows.where("base != ''").select(as_id("portalId").alias("a"), as_base("base").alias("b"))
    named = rows.select("portalId", "prevPortalId").distinct().join(ids.withColumnRenamed("portalId", "prevPortalId"), "prevPortalId", "left_semi")
    nodes = connected_components(in_policy.union(named.select(as_id("portalId"), as_id("prevPortalId"))))
    is_id = F.col("node").startswith("0")
    sizes = nodes.groupBy("root").agg(F.count_if(is_id).alias("ids"), F.count_if(~is_id).alias("policies"))
    linked = nodes.where(is_id).join(sizes, "root").select(
        F.substring("node", 2, 2**31 - 1).alias("portalId"), F.substring("root", 2, 2**31 - 1).alias("history"), "ids", "policies"
    )
    return ids.join(linked, "portalId", "left").select(
        "portalId",
        F.coalesce("history", "portalId").alias("history"),
        F.coalesce("ids", F.lit(1)).cast("bigint").alias("ids"),
        F.coalesce("policies", F.lit(0)).cast("bigint").alias("policies"),
    )
