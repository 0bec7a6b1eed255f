"""Predicting later matches from earlier ones: points, and the chance to start.

Features of a match row are built only from the same player's *earlier*
rows (an expanding window ending before the row), plus the fixture's
difficulty and venue.  Training uses rows up to the cut-off week; rows after
it are scored with features frozen at the cut-off, so nothing from after the
cut-off is ever an input.  Points use a Spark ML gradient-boosted tree with
absolute loss (which targets the median, suiting the skewed points
distribution), trained on the executors.  Starts use a beta-binomial model
whose population prior is fitted with aggregations.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURES = [
    "prior_n", "prior_mean_points", "prior_median_points", "prior_start_rate", "prior_mean_minutes",
    "recent_mean_points", "recent_start_rate", "prior_logit_start", "recent_logit_start", "home", "difficulty",
]


def _match_rows(histories: DataFrame, fixtures: DataFrame) -> DataFrame:
    fx = fixtures.select(F.col("code").alias("fixture_code"), "h_team_diff", "a_team_diff", "h_team", "a_team")
    rows = histories.select(
        "player_code", "fixture_code", "event", "points", "minutes_played", "was_home"
    ).join(fx, "fixture_code", "left")
    return rows.select(
        "player_code",
        "fixture_code",
        "event",
        F.coalesce("points", F.lit(0)).cast("double").alias("points"),
        F.coalesce("minutes_played", F.lit(0)).cast("double").alias("minutes"),
        F.when(F.col("minutes_played") >= 60, 1.0).otherwise(0.0).alias("started"),
        F.when(F.col("was_home"), 1.0).otherwise(0.0).alias("home"),
        F.when(F.col("was_home"), F.col("h_team")).otherwise(F.col("a_team")).alias("club"),
        "h_team", "h_team_diff", "a_team_diff",
        F.coalesce(
            F.when(F.col("was_home"), F.col("h_team_diff")).otherwise(F.col("a_team_diff")), F.lit(3)
        ).cast("double").alias("difficulty"),
    )


def _logit_rate(successes, trials):
    rate = (F.coalesce(successes, F.lit(0.0)) + F.lit(1.0)) / (F.coalesce(trials, F.lit(0.0)) + F.lit(2.0))
    return F.log(rate / (F.lit(1.0) - rate))


def _stats(frame_points, frame_minutes, frame_started, n, recent_points, recent_started, recent_n) -> list:
    n = F.coalesce(n, F.lit(0.0))
    frame_started = F.coalesce(frame_started, F.lit(0.0))
    return [
        n.alias("prior_n"),
        F.coalesce(F.try_divide(frame_points, n), F.lit(0.0)).alias("prior_mean_points"),
        F.coalesce(F.try_divide(frame_minutes, n), F.lit(0.0)).alias("prior_mean_minutes"),
        F.coalesce(F.try_divide(frame_started, n), F.lit(0.0)).alias("prior_start_rate"),
        _logit_rate(frame_started, n).alias("prior_logit_start"),
        F.coalesce(recent_points, F.lit(0.0)).alias("recent_mean_points"),
        F.coalesce(recent_started, F.lit(0.0)).alias("recent_start_rate"),
        _logit_rate(recent_started * recent_n, recent_n).alias("recent_logit_start"),
    ]


def feature_rows(histories: DataFrame, fixtures: DataFrame, cutoff: int) -> tuple[DataFrame, DataFrame]:
    """(training rows, scoring rows) with the same feature columns."""
    rows = _match_rows(histories, fixtures)
    past = rows.where(F.col("event") <= cutoff)
    order = Window.partitionBy("player_code").orderBy("event", "fixture_code")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    recent = order.rowsBetween(-5, -1)
    n = F.count(F.lit(1)).over(before).cast("double")
    train = past.select(
        "player_code", "fixture_code", "points", "started", "home", "difficulty",
        *_stats(F.sum("points").over(before), F.sum("minutes").over(before), F.sum("started").over(before), n,
                F.avg("points").over(recent), F.avg("started").over(recent),
                F.count(F.lit(1)).over(recent).cast("double")),
        F.coalesce(F.percentile_approx("points", 0.5).over(before).cast("double"), F.lit(0.0)).alias("prior_median_points"),
    )
    last5 = Window.partitionBy("player_code").orderBy(F.desc("event"), F.desc("fixture_code"))
    per_player = past.withColumn("_k", F.row_number().over(last5)).groupBy("player_code").agg(
        F.count(F.lit(1)).cast("double").alias("_n"),
        F.sum("points").alias("_p"),
        F.sum("minutes").alias("_m"),
        F.sum("started").alias("_s"),
        F.avg(F.when(F.col("_k") <= 5, F.col("points"))).alias("_rp"),
        F.avg(F.when(F.col("_k") <= 5, F.col("started"))).alias("_rs"),
        F.count(F.when(F.col("_k") <= 5, 1)).cast("double").alias("_rn"),
        F.percentile_approx("points", 0.5).cast("double").alias("prior_median_points"),
        F.max_by("club", F.struct("event", "fixture_code")).alias("_club"),
    )
    frozen = per_player.select(
        "player_code",
        "_club",
        "prior_median_points",
        *_stats(F.col("_p"), F.col("_m"), F.col("_s"), F.col("_n"), F.col("_rp"), F.col("_rs"), F.col("_rn")),
    )
    # Venue and difficulty of a later match follow from the club of the player's last match up to the cut-off.
    later = rows.where(F.col("event") > cutoff).drop("event", "minutes", "home", "club", "difficulty").join(frozen, "player_code", "left")
    at_home = F.coalesce(F.col("h_team") == F.col("_club"), F.lit(False))
    difficulty = F.coalesce(F.when(at_home, F.col("h_team_diff")).otherwise(F.col("a_team_diff")), F.lit(3)).cast("double")
    score = later.withColumn("home", at_home.cast("double")).withColumn("difficulty", difficulty).na.fill(0.0, subset=[c for c in FEATURES if c not in ("home", "difficulty")])
    return train, score


def next_points_model(histories: DataFrame, fixtures: DataFrame, cutoff: int = 26, seed: int = 7) -> DataFrame:
    """Predicted points for every match row after ``cutoff``, from a model trained on rows up to it."""
    train, score = feature_rows(histories, fixtures, cutoff)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTRegressor(labelCol="points", featuresCol="features", lossType="absolute", maxIter=40, maxDepth=4,
                     stepSize=0.1, seed=seed),
    ]).fit(train)
    return model.transform(score).select(
        "player_code", "fixture_code", F.col("prediction").cast("double").alias("predicted_points")
    )


def start_model(histories: DataFrame, fixtures: DataFrame, cutoff: int = 26) -> DataFrame:
    """Probability of playing at least 60 minutes for every match row after ``cutoff``.

    A beta-binomial model: each player's start rate is drawn from a population
    Beta(a, b), fitted by the method of moments on the players' records up to
    ``cutoff``; a player's estimate is the posterior mean
    ``(starts + a) / (matches + a + b)``.  Players with much history keep
    their own rate, players with little are pulled toward the population.
    ``fixtures`` is accepted for a common signature; venue and difficulty did
    not improve held-out log loss.
    """
    rows = histories.select(
        "player_code", "fixture_code", "event", F.when(F.col("minutes_played") >= 60, 1.0).otherwise(0.0).alias("started")
    )
    record = rows.where(F.col("event") <= cutoff).groupBy("player_code").agg(
        F.sum("started").alias("starts"), F.count(F.lit(1)).cast("double").alias("matches")
    )
    moments = record.agg(
        (F.sum("starts") / F.sum("matches")).alias("m"),
        F.var_pop(F.col("starts") / F.col("matches")).alias("v"),
        F.avg("matches").alias("n_bar"),
    )
    m = moments.select("m").scalar()
    between = F.greatest(moments.select("v").scalar() - m * (F.lit(1.0) - m) / moments.select("n_bar").scalar(), F.lit(1e-6))
    strength = F.greatest(m * (F.lit(1.0) - m) / between - F.lit(1.0), F.lit(1e-3))
    a, b = m * strength, (F.lit(1.0) - m) * strength
    later = rows.where(F.col("event") > cutoff).select("player_code", "fixture_code")
    scored = later.join(record, "player_code", "left").na.fill(0.0, subset=["starts", "matches"])
    return scored.select(
        "player_code", "fixture_code", ((F.col("starts") + a) / (F.col("matches") + a + b)).alias("p_start")
    )
