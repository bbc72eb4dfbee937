"""Team strength: a win over a strong team counts for more than a win over a weak one.

Every lost match hands part of the loser's strength to the winner. Matches are reduced to
one row per pair of teams first, so each round of the iteration touches only those pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.matches import prepare_matches
from quarry.session import stored
from quarry.sources.files import read_parquet_table

#: Rounds planned as one job; each job's result is stored, so no plan grows without bound.
_ROUNDS = 4


def team_strength_ranking(prepared: DataFrame, *, passed_on: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """Strength of every team in decided matches of two different teams, strongest first.

    The strengths sum to 1 and solve, for N teams: strength = (1 - p) / N + p * (S + D / N),
    where p is ``passed_on``, S adds up what beaten teams hand on (each its strength, split
    over its losses) and D is the strength of teams that never lost. Rounds go on until every
    strength is within ``tolerance`` of its exact value, as a share of it. Repeated matches
    count each time.
    """
    decided = prepared.where("team_1 <> team_2 and winner in (team_1, team_2)").select(
        "winner", F.when(F.col("winner") == F.col("team_1"), F.col("team_2")).otherwise(F.col("team_1")).alias("loser")
    )
    pairs = decided.groupBy("winner", "loser").agg(F.count("*").alias("losses"))
    totals = pairs.groupBy("loser").agg(F.sum("losses").alias("all_losses"))
    pairs = stored(pairs.join(totals, "loser").select("winner", "loser", (F.col("losses") / F.col("all_losses")).alias("share")), "lost-matches")
    teams = pairs.select(F.col("winner").alias("team")).union(pairs.select("loser")).distinct()
    beaten = pairs.select(F.col("loser").alias("team")).distinct().withColumn("lost", F.lit(True))
    teams = stored(teams.join(beaten, "team", "left").select("team", F.col("lost").isNotNull().alias("lost")), "teams")
    count = max(teams.count(), 1)

    strength = teams.select("team", "lost", F.lit(1 / count).alias("strength"), F.lit(0.0).alias("moved"))
    while True:
        for _ in range(_ROUNDS):
            given = pairs.join(strength.select(F.col("team").alias("loser"), "strength"), "loser")
            won = given.groupBy(F.col("winner").alias("team")).agg(F.sum(F.col("strength") * F.col("share")).alias("won"))
            kept = strength.agg(F.coalesce(F.sum(F.when(~F.col("lost"), F.col("strength"))), F.lit(0.0)).alias("kept"))
            new = (1 - passed_on) / count + passed_on * (F.coalesce("won", F.lit(0.0)) + F.col("kept") / count)
            strength = strength.join(won, "team", "left").crossJoin(F.broadcast(kept)).select(
                "team", "lost", new.alias("strength"), F.abs(new - F.col("strength")).alias("moved")
            )
        strength = stored(strength, "strength")
        # What is still to come is a geometric series of the last round's moves.
        moved, least = strength.agg(F.coalesce(F.sum("moved"), F.lit(0.0)), F.coalesce(F.min("strength"), F.lit(1.0))).first()
        if moved * passed_on / (1 - passed_on) <= tolerance * least:
            return strength.select("team", "strength").orderBy(F.desc("strength"), "team")


def team_strength_ranking_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return team_strength_ranking(prepare_matches(read_parquet_table(spark, folder, "odi_matches")))
