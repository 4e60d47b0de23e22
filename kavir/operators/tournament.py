"""Group-stage points tables: 3 points for a win, 1 for a draw, the top teams advance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def standings(results: DataFrame, qualify: int = 2) -> DataFrame:
    """Points table per group from ``(group, home_team, away_team, home_goals, away_goals)``.

    Each match gives one row per side, so the table is a single aggregate by group and
    team; teams are ranked by points, goal difference, goals scored, then name, and the
    first ``qualify`` of each group advance.
    """
    home = results.select(
        "group", F.col("home_team").alias("team"), F.col("home_goals").alias("gf"), F.col("away_goals").alias("ga")
    )
    away = results.select(
        "group", F.col("away_team").alias("team"), F.col("away_goals").alias("gf"), F.col("home_goals").alias("ga")
    )
    sides = home.unionByName(away)
    points = F.when(F.col("gf") > F.col("ga"), 3).when(F.col("gf") == F.col("ga"), 1).otherwise(0)
    table = sides.groupBy("group", "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("gf") > F.col("ga")).alias("won"),
        F.count_if(F.col("gf") == F.col("ga")).alias("drawn"),
        F.count_if(F.col("gf") < F.col("ga")).alias("lost"),
        F.sum("gf").alias("goals_for"),
        F.sum("ga").alias("goals_against"),
        F.sum(points).alias("points"),
    ).withColumn("goal_difference", F.col("goals_for") - F.col("goals_against"))
    w = Window.partitionBy("group").orderBy(
        F.col("points").desc(), F.col("goal_difference").desc(), F.col("goals_for").desc(), F.col("team").asc()
    )
    return table.withColumn("position", F.row_number().over(w).cast("int")).withColumn(
        "advances", F.col("position") <= qualify
    )


def outcome_label(home_goals: str = "home_goals", away_goals: str = "away_goals"):
    """0 for a home win, 1 for a draw, 2 for an away win."""
    return (
        F.when(F.col(home_goals) > F.col(away_goals), 0)
        .when(F.col(home_goals) == F.col(away_goals), 1)
        .otherwise(2)
        .cast("double")
    )


def outcome_model(matches: DataFrame, features: list[str], hidden=(64, 32), seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Three-class outcome classifier (multilayer perceptron) over team-difference features.

    Features are standardised with training means and deviations; a seeded hash of the
    match key holds out ``test_share`` of matches. Returns held-out matches with the
    predicted class, its probability and the true label.
    """
    from pyspark.ml.classification import MultilayerPerceptronClassifier
    from pyspark.ml.functions import vector_to_array

    from kavir.operators.models import assemble, unit_hash

    data = matches.withColumn("label", outcome_label()).withColumn("_held", unit_hash(F.col("match_id"), seed) < test_share)
    train = data.filter(~F.col("_held"))
    stats = train.agg(*[F.avg(c).alias(f"m_{c}") for c in features], *[F.stddev_pop(c).alias(f"s_{c}") for c in features]).first()
    scaled = data
    for c in features:
        s = stats[f"s_{c}"] or 0.0
        scaled = scaled.withColumn(c, (F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(s) if s > 0 else F.lit(0.0))
    vec = assemble(scaled, features)
    model = MultilayerPerceptronClassifier(layers=[len(features), *hidden, 3], seed=seed, maxIter=100).fit(vec.filter(~F.col("_held")))
    out = model.transform(vec.filter("_held"))
    return out.select(
        "match_id", F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction"),
        F.array_max(vector_to_array("probability")).alias("probability"),
    )


def earlier_meetings(matches: DataFrame) -> DataFrame:
    """Each match between two different teams with the results of their earlier meetings.

    Adds ``meetings, home_team_wins, draws, away_team_wins, last_meeting``, counted over matches
    on earlier dates with both goals known, whichever team played at home then. Results are added
    up per pair of teams and day first, so that two teams that met very often don't fill a task.
    """
    rows = matches.filter("home_team != away_team").withColumns(
        {"_first": F.least("home_team", "away_team"), "_second": F.greatest("home_team", "away_team")}
    )
    lead = F.when(F.col("home_team") == F.col("_first"), 1).otherwise(-1) * (F.col("home_goals") - F.col("away_goals"))
    days = rows.groupBy("_first", "_second", "match_date").agg(
        F.count(lead).alias("met"), F.count_if(lead > 0).alias("first_won"), F.count_if(lead == 0).alias("drawn")
    )
    before = Window.partitionBy("_first", "_second").orderBy("match_date").rowsBetween(Window.unboundedPreceding, -1)
    history = days.select(
        "_first", "_second", "match_date",
        *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}") for c in ("met", "first_won", "drawn")),
        F.max(F.when(F.col("met") > 0, F.col("match_date"))).over(before).alias("last_meeting"),
    )
    second_won = F.col("_met") - F.col("_first_won") - F.col("_drawn")
    at_home = F.col("home_team") == F.col("_first")
    return rows.join(history, ["_first", "_second", "match_date"]).withColumns({
        "meetings": F.col("_met"),
        "home_team_wins": F.when(at_home, F.col("_first_won")).otherwise(second_won),
        "draws": F.col("_drawn"),
        "away_team_wins": F.when(at_home, second_won).otherwise(F.col("_first_won")),
    }).drop("_first", "_second", "_met", "_first_won", "_drawn")


def predicted_table(outcomes: DataFrame, qualify: int = 2) -> DataFrame:
    """Matches, points and position of each team from predicted outcomes (0 home win, 1 draw, 2 away win)."""
    home = F.element_at(F.array(F.lit(3), F.lit(1), F.lit(0)), F.col("outcome") + 1)
    away = F.element_at(F.array(F.lit(0), F.lit(1), F.lit(3)), F.col("outcome") + 1)
    sides = F.array(F.struct(F.col("home_team").alias("team"), home.alias("won")), F.struct(F.col("away_team").alias("team"), away.alias("won")))
    group = ["tournament_id", "group_name"]
    table = outcomes.select(*group, F.inline(sides)).groupBy(*group, "team").agg(
        F.count("*").alias("matches"), F.sum("won").alias("points")
    )
    order = Window.partitionBy(*group).orderBy(F.col("points").desc(), "team")
    return table.withColumn("position", F.row_number().over(order).cast("int")).withColumn("advances", F.col("position") <= qualify)
