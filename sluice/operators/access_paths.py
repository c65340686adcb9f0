"""How far an identity leads: chains of role assumptions seen in the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.joins import broadcast_if_small
from sluice.session import cut_lineage


def role_assumptions(events: DataFrame) -> DataFrame:
    """Each distinct pair of a caller and a role it assumed successfully: ``caller_arn`` and ``role_arn``.

    A session acts under the role that issued it, so the issuer is the caller where there is one.
    Repeated events change nothing, and a role that assumes itself gives no pair.
    """
    caller = F.coalesce("userIdentity.sessionContext.sessionIssuer.arn", "userIdentity.arn")
    assumed = events.where((F.col("eventName") == "AssumeRole") & F.col("errorCode").isNull())
    pairs = assumed.select(caller.alias("caller_arn"), F.col("requestParameters")["roleArn"].alias("role_arn"))
    return pairs.where(F.col("caller_arn") != F.col("role_arn")).distinct()


def reachable(steps: DataFrame) -> DataFrame:
    """Every node that each start can reach along directed steps, with the least number of steps.

    ``steps`` holds distinct pairs of text ids (from, to) in its two columns, which the result keeps and
    adds ``hops`` to. Chains may be of any length and may run in circles; a start is not listed as its own
    goal, and pairs with a null are ignored.

    Each round takes only the pairs found by the round before one step further, so no chain is walked
    twice and the rounds are as many as the longest shortest chain has steps. The pairs stay distributed:
    Spark's driver only learns whether a round found any.
    """
    start, goal = steps.columns
    edges = cut_lineage(steps.where(F.col(start) != F.col(goal)).distinct())
    onward, _ = broadcast_if_small(edges.select(F.col(start).alias("_at"), F.col(goal).alias("_next")))
    newest = edges.withColumn("hops", F.lit(1))
    found = newest
    while not newest.isEmpty():
        further = (newest.join(onward, F.col(goal) == F.col("_at"))
                   .where(F.col("_next") != F.col(start))
                   .select(start, F.col("_next").alias(goal), (F.col("hops") + 1).alias("hops")).distinct())
        newest = cut_lineage(further.join(found, [start, goal], "left_anti"))
        found = found.union(newest)
    return found
