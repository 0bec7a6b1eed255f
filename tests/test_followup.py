"""Rejected batches and the weekly run: what is kept, what comes back, what a rerun replaces."""

import random

from pyspark.sql import functions as F
from matchday.plans import quarantine


def test_the_next_sound_batch_of_a_url_replaces_a_rejected_one(spark):
    draw = random.Random(4)
    rows = [(i, f"u{draw.randrange(5)}", draw.randrange(6) * 40_000, draw.choice([None, None, 2])) for i in range(120)]
    batches = spark.createDataFrame(rows, "batch_id long, url string, at long, problems long").withColumn("fetched_at", F.timestamp_seconds("at"))
    expected = {}
    for i, url, at, problems in rows:
        later = [(t, j) for j, u, t, p in rows if p is None and u == url and (t, j) > (at, i)]
        if problems:
            expected[i] = min(later)[1] if later else None
    found = quarantine.replacements(batches.drop("at")).collect()
    assert {r["batch_id"]: r["replaced_by"] for r in found} == expected and len(found) == len(expected)
