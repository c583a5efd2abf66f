"""Passengers travelling on one ticket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.plans.passengers import ID, LABEL, labelled, unlabelled
from tabular_insights.sources.scratch import stored


def party_features(known: DataFrame, unknown: DataFrame) -> DataFrame:
    """Per passenger of both manifests: the size of the party on the same ticket,
    how many of its other members have a known outcome, and their survival rate.

    A passenger counts once however often the row is repeated, and with the row in
    ``known`` when both manifests hold it. The own outcome never enters the own row.
    Party totals are stored before they are joined back, so that adaptive execution
    can split a ticket that very many passengers share."""
    rows = known.select(ID, "Ticket", F.col(LABEL).alias("outcome"), F.lit(1).alias("known")).unionByName(
        unknown.select(ID, "Ticket", F.lit(None).cast("int").alias("outcome"), F.lit(0).alias("known"))
    )
    members = rows.groupBy(ID).agg(F.max(F.struct("known", "outcome", "Ticket")).alias("m")).select(ID, "m.*")
    parties = stored(
        members.groupBy("Ticket").agg(
            F.count(F.lit(1)).alias("PartySize"), F.sum("known").alias("n_known"), F.sum("outcome").alias("n_survived")
        ),
        "ticket-parties",
    )
    others = F.col("n_known") - F.col("known")
    survived = F.col("n_survived") - F.coalesce("outcome", F.lit(0))
    return members.join(parties, "Ticket").select(
        ID, "PartySize", others.alias("LabelledOthers"), F.when(others > 0, survived / others).alias("OthersSurvivalRate")
    )


def ticket_party_features(spark: SparkSession, folder: str) -> DataFrame:
    """Party size and the fate of the other members, as candidate model inputs."""
    return party_features(labelled(spark, folder), unlabelled(spark, folder))
