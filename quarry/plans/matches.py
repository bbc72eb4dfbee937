"""One-day match results: preparation, team records, grounds, seasons and head-to-head.

Input ``odi_matches`` (all text): scorecard, team_1, team_2, winner, margin, ground,
match_date ('Mon D, YYYY'). Every statistic reads :func:`prepare_matches`. Team texts are
compared exactly. Each statistic is one aggregation pass: the two sides of a match are
unfolded with ``inline`` inside the scan's stage, and per-side counts are conditional
counts in the same aggregate, rather than two aggregates joined together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import complement_percentage, percentage
from quarry.functions.text import year_from_text
from quarry.operators.quality import describe_columns, null_profile
from quarry.operators.relational import top_k
from quarry.sources.files import read_csv_text, read_parquet_table


def prepare_matches(matches: DataFrame) -> DataFrame:
    """Drop matches without a margin and add ``year`` read from the date text.

    An empty margin counts as present. year is the second comma-separated piece of
    match_date read as an integer, NULL when absent or unreadable.
    """
    return matches.where(F.col("margin").isNotNull()).withColumn("year", year_from_text(F.col("match_date")))


def wins_per_team(prepared: DataFrame) -> DataFrame:
    """Matches per winner text ('no result' and 'tied' are groups like any other)."""
    return prepared.groupBy("winner").agg(F.count(F.lit(1)).alias("win_count"))


def default_team(prepared: DataFrame) -> Column:
    """The text most frequent in team_1, ties to the lowest in binary order.

    Returned as a scalar subquery, so it is computed once by Spark inside the plan.
    """
    ranked = (
        prepared.where(F.col("team_1").isNotNull())
        .groupBy("team_1")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("team_1").asc())
        .limit(1)
        .select("team_1")
    )
    return ranked.scalar()


def _team(prepared: DataFrame, team: str | None) -> Column:
    return default_team(prepared) if team is None else F.lit(team)


def team_win_loss(prepared: DataFrame, team: str | None = None) -> DataFrame:
    """One team's matches on either side, wins, and win and loss percentages.

    loss_pct is 100 − win_pct, so ties and no-results count as losses; both are NULL
    when the team played no match.
    """
    t = _team(prepared, team)
    played = F.coalesce((F.col("team_1") == t) | (F.col("team_2") == t), F.lit(False))
    won = played & F.coalesce(F.col("winner") == t, F.lit(False))
    counts = prepared.agg(F.count_if(played).alias("played"), F.count_if(won).alias("wins"))
    return counts.select(
        t.alias("team"),
        "played",
        "wins",
        percentage("wins", "played").alias("win_pct"),
        complement_percentage("wins", "played").alias("loss_pct"),
    )


def opponent_counts(prepared: DataFrame, team: str | None = None, both_sides_only: bool = True) -> DataFrame:
    """Matches the team played against each opponent.

    n1 counts (opponent, team) records and n2 (team, opponent). With ``both_sides_only``
    only opponents met on both sides of the record are kept. Rows naming the team on
    both sides, or a NULL side, are ignored.
    """
    t = _team(prepared, team)
    as_second = F.coalesce((F.col("team_2") == t) & (F.col("team_1") != t), F.lit(False))
    as_first = F.coalesce((F.col("team_1") == t) & (F.col("team_2") != t), F.lit(False))
    sides = prepared.where(as_second | as_first).select(
        F.when(as_second, F.col("team_1")).otherwise(F.col("team_2")).alias("opponent"),
        as_second.alias("s1"),
    )
    counts = sides.groupBy("opponent").agg(
        F.count_if(F.col("s1")).alias("n1"), F.count_if(~F.col("s1")).alias("n2")
    )
    if both_sides_only:
        counts = counts.where((F.col("n1") > 0) & (F.col("n2") > 0))
    return counts.select("opponent", (F.col("n1") + F.col("n2")).alias("played"))


def top_grounds(prepared: DataFrame, k: int | None = 10) -> DataFrame:
    """The ``k`` grounds with most matches; ties by ground text, NULL last."""
    counts = prepared.groupBy("ground").agg(F.count(F.lit(1)).alias("played"))
    return top_k(counts, [F.col("played").desc(), F.col("ground").asc_nulls_last()], k)


def _sides(prepared: DataFrame) -> DataFrame:
    """One row per side of each match: team, side number and whether that side won."""
    sides = F.array(
        F.struct(
            F.col("team_1").alias("team"),
            F.lit(1).alias("side"),
            F.coalesce(F.col("winner") == F.col("team_1"), F.lit(False)).alias("won"),
        ),
        F.struct(
            F.col("team_2").alias("team"),
            F.lit(2).alias("side"),
            F.coalesce(F.col("winner") == F.col("team_2"), F.lit(False)).alias("won"),
        ),
    )
    return prepared.select("ground", "year", F.inline(sides))


def team_ground_performance(prepared: DataFrame, both_sides_only: bool = True) -> DataFrame:
    """Matches, wins and win percentage per team and ground.

    With ``both_sides_only`` a pair is kept only if the team played there as team_1 and
    as team_2 at least once; team and ground must be non-NULL.
    """
    sides = _sides(prepared).where(F.col("team").isNotNull() & F.col("ground").isNotNull())
    first = F.col("side") == 1
    counts = sides.groupBy("team", "ground").agg(
        F.count_if(first).alias("p1"),
        F.count_if(first & F.col("won")).alias("w1"),
        F.count_if(~first).alias("p2"),
        F.count_if(~first & F.col("won")).alias("w2"),
    )
    if both_sides_only:
        counts = counts.where((F.col("p1") > 0) & (F.col("p2") > 0))
    played = F.col("p1") + F.col("p2")
    wins = F.col("w1") + F.col("w2")
    return counts.select(
        "team",
        "ground",
        played.alias("played"),
        wins.alias("wins"),
        percentage(wins, played).alias("win_pct"),
    )


def matches_per_year(prepared: DataFrame) -> DataFrame:
    """Matches per year, newest first, NULL year last."""
    return (
        prepared.groupBy("year")
        .agg(F.count(F.lit(1)).alias("played"))
        .orderBy(F.col("year").desc_nulls_last())
    )


def team_season_records(prepared: DataFrame) -> DataFrame:
    """Per team and year: matches on either side, wins and win percentage.

    A match naming the same team on both sides counts once for it.
    """
    teams = prepared.select(
        "year", "winner", F.explode(F.array_distinct(F.array("team_1", "team_2"))).alias("team")
    ).where(F.col("team").isNotNull())
    counts = teams.groupBy("team", "year").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.coalesce(F.col("winner") == F.col("team"), F.lit(False))).alias("wins"),
    )
    return counts.withColumn("win_pct", percentage("wins", "played"))


def head_to_head_records(prepared: DataFrame) -> DataFrame:
    """Per pair of teams that met (smaller text first): matches and wins of each side."""
    met = prepared.where(
        F.col("team_1").isNotNull() & F.col("team_2").isNotNull() & (F.col("team_1") != F.col("team_2"))
    ).select(
        F.least("team_1", "team_2").alias("team_a"),
        F.greatest("team_1", "team_2").alias("team_b"),
        "winner",
    )
    return met.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.coalesce(F.col("winner") == F.col("team_a"), F.lit(False))).alias("a_wins"),
        F.count_if(F.coalesce(F.col("winner") == F.col("team_b"), F.lit(False))).alias("b_wins"),
    )


# -- whole job ---------------------------------------------------------------------------


def match_report_job(spark: SparkSession, export_path: str, output_dir: str) -> DataFrame:
    """Whole match-statistics job over the raw CSV export (every column text).

    Profiles the raw rows (NULLs and summary statistics per column), prepares them once
    into a Parquet table under ``output_dir`` (so later outputs read a columnar table
    instead of re-parsing CSV, and lineage is cut), then writes every statistic as a
    Parquet folder. Returns matches per year, newest first.
    """
    out = output_dir.rstrip("/")
    # Parse the CSV once; the profiles and the preparation read the columnar copy.
    read_csv_text(spark, export_path, sep=",").write.mode("overwrite").parquet(f"{out}/_work/raw")
    raw = spark.read.parquet(f"{out}/_work/raw")
    null_profile(raw).write.mode("overwrite").parquet(f"{out}/raw_null_profile")
    describe_columns(raw).write.mode("overwrite").parquet(f"{out}/raw_description")
    prepare_matches(raw).write.mode("overwrite").parquet(f"{out}/prepared_matches")
    prepared = spark.read.parquet(f"{out}/prepared_matches")
    # Counts by winner, by ground and by year come from one scan and one shuffle.
    single_counts(prepared).write.mode("overwrite").parquet(f"{out}/_work/single_counts")
    counts = spark.read.parquet(f"{out}/_work/single_counts")
    outputs = {
        "wins_per_team": counts.where(F.col("by") == "winner").select("winner", F.col("n").alias("win_count")),
        "team_win_loss": team_win_loss(prepared),
        "opponent_counts": opponent_counts(prepared),
        "top_grounds": top_k(
            counts.where(F.col("by") == "ground").select("ground", F.col("n").alias("played")),
            [F.col("played").desc(), F.col("ground").asc_nulls_last()],
            10,
        ),
        "team_ground_performance": team_ground_performance(prepared),
        "matches_per_year": counts.where(F.col("by") == "year")
        .select("year", F.col("n").alias("played"))
        .orderBy(F.col("year").desc_nulls_last()),
    }
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    return outputs["matches_per_year"]


def single_counts(prepared: DataFrame) -> DataFrame:
    """Prepared matches counted by winner, by ground and by year in one grouping-sets
    aggregate; ``by`` names the grouping and a NULL key stays a group of its own."""
    grouped = prepared.groupingSets([["winner"], ["ground"], ["year"]], "winner", "ground", "year")
    counts = grouped.agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid"))
    by = F.when(F.col("gid") == 3, "winner").when(F.col("gid") == 5, "ground").otherwise("year")
    return counts.select(by.alias("by"), "winner", "ground", "year", "n")


# -- runs over a folder of Parquet tables --------------------------------------------------


def prepared_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return prepare_matches(read_parquet_table(spark, folder, "odi_matches"))


def prepare_matches_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return prepared_from_tables(spark, folder)


def wins_per_team_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return wins_per_team(prepared_from_tables(spark, folder))


def team_win_loss_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return team_win_loss(prepared_from_tables(spark, folder))


def opponent_counts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return opponent_counts(prepared_from_tables(spark, folder))


def top_grounds_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return top_grounds(prepared_from_tables(spark, folder))


def team_ground_performance_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return team_ground_performance(prepared_from_tables(spark, folder))


def matches_per_year_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return matches_per_year(prepared_from_tables(spark, folder))


def team_season_records_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return team_season_records(prepared_from_tables(spark, folder))


def head_to_head_records_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return head_to_head_records(prepared_from_tables(spark, folder))


# -- reference SQL (DuckDB, over views named after the tables) ---------------------------

#: Prepared matches: margin present, year from the second comma-separated piece.
PREPARE_MATCHES_SQL = """
SELECT scorecard, team_1, team_2, winner, margin, ground, match_date,
       CASE WHEN regexp_full_match(p, '[+-]?[0-9]+') THEN TRY_CAST(p AS INTEGER) END AS year
FROM (SELECT *, regexp_replace(string_split(match_date, ',')[2], '^\\s+|\\s+$', '', 'g') AS p
      FROM odi_matches WHERE margin IS NOT NULL)
"""

_P = f"WITH p AS ({PREPARE_MATCHES_SQL})"
_TEAM = """t AS (SELECT team_1 AS team FROM p WHERE team_1 IS NOT NULL
                 GROUP BY team_1 ORDER BY COUNT(*) DESC, team_1 LIMIT 1)"""

#: Wins per winner text.
WINS_PER_TEAM_SQL = f"{_P} SELECT winner, COUNT(*) AS win_count FROM p GROUP BY winner"

#: Record of the most frequent first-side team.
TEAM_WIN_LOSS_SQL = f"""{_P}, {_TEAM},
c AS (SELECT t.team,
             COUNT(*) FILTER (WHERE p.team_1 = t.team OR p.team_2 = t.team) AS played,
             COUNT(*) FILTER (WHERE (p.team_1 = t.team OR p.team_2 = t.team) AND p.winner = t.team) AS wins
      FROM t, p GROUP BY t.team)
SELECT team, played, wins,
       CASE WHEN played > 0 THEN ((wins * 20000 + played) // (2 * played)) / 100.0 END AS win_pct,
       CASE WHEN played > 0 THEN (10000 - (wins * 20000 + played) // (2 * played)) / 100.0 END AS loss_pct
FROM c
"""

#: Opponents of that team met on both sides.
OPPONENT_COUNTS_SQL = f"""{_P}, {_TEAM},
s AS (SELECT p.team_1 AS opponent, 1 AS side FROM p, t WHERE p.team_2 = t.team AND p.team_1 <> t.team
      UNION ALL
      SELECT p.team_2 AS opponent, 2 AS side FROM p, t WHERE p.team_1 = t.team AND p.team_2 <> t.team)
SELECT opponent, COUNT(*) AS played FROM s GROUP BY opponent
HAVING COUNT(*) FILTER (WHERE side = 1) > 0 AND COUNT(*) FILTER (WHERE side = 2) > 0
"""

#: The ten busiest grounds.
TOP_GROUNDS_SQL = f"""{_P}
SELECT ground, COUNT(*) AS played FROM p GROUP BY ground
ORDER BY played DESC, ground ASC NULLS LAST LIMIT 10
"""

#: Team records per ground, pairs seen on both sides only.
TEAM_GROUND_PERFORMANCE_SQL = f"""{_P},
s AS (SELECT team_1 AS team, ground, 1 AS side, winner = team_1 AS won FROM p
      UNION ALL SELECT team_2, ground, 2, winner = team_2 FROM p),
c AS (SELECT team, ground,
             COUNT(*) FILTER (WHERE side = 1) AS p1, COUNT(*) FILTER (WHERE side = 1 AND won) AS w1,
             COUNT(*) FILTER (WHERE side = 2) AS p2, COUNT(*) FILTER (WHERE side = 2 AND won) AS w2
      FROM s WHERE team IS NOT NULL AND ground IS NOT NULL GROUP BY team, ground)
SELECT team, ground, p1 + p2 AS played, w1 + w2 AS wins,
       (((w1 + w2) * 20000 + p1 + p2) // (2 * (p1 + p2))) / 100.0 AS win_pct
FROM c WHERE p1 > 0 AND p2 > 0
"""

#: Matches per year, newest first.
MATCHES_PER_YEAR_SQL = f"{_P} SELECT year, COUNT(*) AS played FROM p GROUP BY year ORDER BY year DESC NULLS LAST"

#: Team records per season.
TEAM_SEASON_RECORDS_SQL = f"""{_P},
s AS (SELECT team_1 AS team, year, winner FROM p
      UNION ALL SELECT team_2, year, winner FROM p WHERE team_2 IS DISTINCT FROM team_1)
SELECT team, year, COUNT(*) AS played, COUNT(*) FILTER (WHERE winner = team) AS wins,
       ((COUNT(*) FILTER (WHERE winner = team) * 20000 + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS win_pct
FROM s WHERE team IS NOT NULL GROUP BY team, year
"""

#: Head-to-head records of every pair that met.
HEAD_TO_HEAD_RECORDS_SQL = f"""{_P}
SELECT least(team_1, team_2) AS team_a, greatest(team_1, team_2) AS team_b, COUNT(*) AS played,
       COUNT(*) FILTER (WHERE winner = least(team_1, team_2)) AS a_wins,
       COUNT(*) FILTER (WHERE winner = greatest(team_1, team_2)) AS b_wins
FROM p WHERE team_1 IS NOT NULL AND team_2 IS NOT NULL AND team_1 <> team_2
GROUP BY 1, 2
"""

#: The whole report returns matches per year.
ODI_MATCH_REPORT_SQL = MATCHES_PER_YEAR_SQL
