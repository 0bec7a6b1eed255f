"""The models use nothing from after their cut-off week."""

from pyspark.sql import functions as F

from matchday.plans import models
from matchday.sources.tables import Tables


def test_points_features_ignore_what_happened_after_the_cutoff(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    later = F.col("event") > 26
    changed = t.player_histories.withColumn("was_home", F.when(later, ~F.col("was_home")).otherwise(F.col("was_home")))
    changed = changed.withColumn("minutes_played", F.when(later, F.lit(1)).otherwise(F.col("minutes_played")))
    keys = ["player_code", "fixture_code", *models.FEATURES]
    before, after = (models.feature_rows(rows, t.fixtures, 26)[1].select(*keys) for rows in (t.player_histories, changed))
    assert before.count() > 0 and before.exceptAll(after).isEmpty()
