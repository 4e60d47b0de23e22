"""Football jobs over the stored matches: group points tables and an outcome model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kavir.operators import models as md
from kavir.operators.tournament import earlier_meetings, outcome_label, outcome_model, predicted_table, standings
from kavir.session import input_tag, work_dir
from kavir.sources import read_table
from kavir.sources.sinks import save_result, stored_result


def played_matches(spark: SparkSession, base: str) -> DataFrame:
    """Matches with a result."""
    return read_table(spark, base, "matches").filter("home_goals is not null and away_goals is not null")


def group_standings(spark: SparkSession, base: str) -> DataFrame:
    """Points table of every tournament group; the top two advance."""
    stage = played_matches(spark, base).filter("tournament_id is not null and group_name is not null")
    table = standings(stage.withColumn("group", F.struct("tournament_id", "group_name")), 2)
    return table.select("group.*", *[c for c in table.columns if c != "group"])


def match_outcome_model(spark: SparkSession, base: str) -> DataFrame:
    """Held-out home win, draw or away win predictions from the teams' career differences."""
    matches = played_matches(spark, base)
    features = [c for c in matches.columns if c.startswith("dif_")]
    return outcome_model(matches.dropna(subset=features), features)


def fixture_history(spark: SparkSession, base: str) -> DataFrame:
    """Earlier meetings of the two teams of every tournament match."""
    return earlier_meetings(read_table(spark, base, "matches")).filter("wcm = 1").select(
        "match_id", "home_team", "away_team", "meetings", "home_team_wins", "draws", "away_team_wins", "last_meeting"
    )


FIXTURE_HISTORY_SQL = """
SELECT f.match_id, f.home_team, f.away_team, count(m.match_id) AS meetings,
       count(*) FILTER (WHERE CASE WHEN m.home_team = f.home_team THEN m.home_goals > m.away_goals ELSE m.home_goals < m.away_goals END),
       count(*) FILTER (WHERE m.home_goals = m.away_goals),
       count(*) FILTER (WHERE CASE WHEN m.home_team = f.home_team THEN m.home_goals < m.away_goals ELSE m.home_goals > m.away_goals END),
       max(m.match_date) AS last_meeting
FROM matches f LEFT JOIN matches m
  ON m.match_date < f.match_date AND m.home_goals IS NOT NULL AND m.away_goals IS NOT NULL
  AND ((m.home_team = f.home_team AND m.away_team = f.away_team) OR (m.home_team = f.away_team AND m.away_team = f.home_team))
WHERE f.wcm = 1 AND f.home_team <> f.away_team
GROUP BY f.match_id, f.home_team, f.away_team
"""


def tournament_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Points table of every tournament group, from outcomes predicted by a model of the qualifiers.

    The predicted outcome of each match is stored under ``forecast/outcomes``, and the model's
    accuracy on qualifiers held out of a first fit under ``forecast/accuracy``.
    """
    matches = read_table(spark, base, "matches")
    features = [c for c in matches.columns if c.startswith("dif_")]
    rows = md.assemble(matches.fillna(0, features), features)  # a missing difference counts as none
    known = rows.filter("wcm = 0 and home_goals is not null and away_goals is not null").withColumn("label", outcome_label())
    split = md.stratified_flag(known, "match_id", "label", 0.3)
    fit = md.CLASSIFIERS["logistic"]().fit
    held = fit(split.filter(~F.col("_held"))).transform(split.filter("_held"))
    folder = work_dir(spark, f"forecast/{input_tag(base)}")
    save_result(held.agg(F.count("*").alias("matches"), F.avg((F.col("label") == F.col("prediction")).cast("int")).alias("accuracy")), f"{folder}/accuracy")
    stage = rows.filter("wcm = 1 and tournament_id is not null and group_name is not null and home_team != away_team")
    outcomes = stored_result(
        fit(known).transform(stage).select(
            "match_id", "tournament_id", "group_name", "home_team", "away_team", F.col("prediction").cast("int").alias("outcome")
        ),
        f"{folder}/outcomes",
    )
    return predicted_table(outcomes)
