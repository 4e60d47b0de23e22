"""Standings and outcome predictions over the stored matches."""

from __future__ import annotations

from pyspark.sql import functions as F

from kavir.operators.tournament import earlier_meetings, outcome_label
from kavir.plans import tournament
from kavir.session import input_tag, work_dir
from tests.conftest import assert_same, duck

STANDINGS = """
WITH m AS (FROM matches WHERE tournament_id IS NOT NULL AND group_name IS NOT NULL AND home_goals + away_goals IS NOT NULL),
side AS (
  SELECT tournament_id, group_name, home_team AS team, home_goals AS gf, away_goals AS ga FROM m
  UNION ALL SELECT tournament_id, group_name, away_team, away_goals, home_goals FROM m
),
t AS (
  SELECT tournament_id, group_name, team, count(*) AS played,
         sum(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END)::BIGINT AS points,
         sum(gf)::BIGINT AS scored, sum(gf - ga)::BIGINT AS difference
  FROM side GROUP BY ALL
)
SELECT tournament_id, group_name, team, played, points,
       row_number() OVER (PARTITION BY tournament_id, group_name ORDER BY points DESC, difference DESC, scored DESC, team) <= 2
FROM t
"""


def test_standings(spark, sf001):
    got = tournament.group_standings(spark, sf001)
    assert_same(got.select("tournament_id", "group_name", "team", "played", "points", "advances"), duck(sf001), STANDINGS)


def test_outcomes_beat_the_most_common_one(spark, sf001):
    rows = tournament.match_outcome_model(spark, sf001.replace("sf0.01", "sf0.1")).collect()
    labels = [r.label for r in rows]
    right = sum(r.label == r.prediction for r in rows)
    print(len(rows), right / len(rows), max(map(labels.count, set(labels))) / len(rows))
    assert right > max(map(labels.count, set(labels)))


def test_fixture_history(spark, sf001):
    assert_same(tournament.fixture_history(spark, sf001), duck(sf001), tournament.FIXTURE_HISTORY_SQL)


def test_history_ignores_who_played_at_home(spark):
    """Invented matches: two on one day, one unplayed, and a team against itself."""
    rows = [(1, 1, "a", "b", 2, 1), (2, 2, "b", "a", 1, 1), (2, 3, "a", "b", 0, 3), (3, 4, "b", "a", None, 1), (3, 5, "a", "a", 1, 1), (4, 6, "b", "a", 1, 0)]
    swapped = [(d, i, v, h, ag, hg) if i < 6 else (d, i, h, v, hg, ag) for d, i, h, v, hg, ag in rows]
    for table in (rows, swapped):
        df = spark.createDataFrame(table, "day int, match_id int, home_team string, away_team string, home_goals int, away_goals int")
        got = earlier_meetings(df.selectExpr("date_add('2020-01-01', day) as match_date", "*")).filter("match_id = 6").first()
        assert (got.meetings, got.home_team_wins, got.draws, got.away_team_wins, got.last_meeting.day) == (3, 1, 1, 1, 3)


def test_forecast(spark, sf001, tmp_path):
    """Points add up, tournament goals don't matter, and the model beats the commonest outcome."""
    base = sf001.replace("sf0.01", "sf0.1")
    matches = spark.read.parquet(f"{base}/matches.parquet")
    table = tournament.tournament_forecast(spark, base)
    sums = table.groupBy("tournament_id", "group_name").agg(F.sum("points").alias("p"), (F.sum("matches") / 2).alias("m"))
    assert sums.filter("p < 2 * m or p > 3 * m").isEmpty() and not sums.isEmpty()
    assert table.filter("advances != (position <= 2)").isEmpty()
    outcomes = spark.read.parquet(work_dir(spark, f"forecast/{input_tag(base)}/outcomes"))
    label = outcome_label().alias("label")
    played = outcomes.join(matches.filter("home_goals + away_goals is not null").select("match_id", label), "match_id")
    common = matches.filter("wcm = 0 and home_goals + away_goals is not null").groupBy(label).count().orderBy(F.desc("count")).first().label
    right = played.agg(F.count_if(F.col("outcome") == F.col("label")), F.count_if(F.col("label") == common)).first()
    assert right[0] > right[1]
    goals = F.when(F.col("wcm") == 1, 9).otherwise(F.col("home_goals")).cast("int")
    matches.withColumn("home_goals", goals).write.parquet(f"{tmp_path}/matches.parquet")
    want, got = (sorted(map(repr, t.collect())) for t in (table, tournament.tournament_forecast(spark, str(tmp_path))))
    assert got == want
