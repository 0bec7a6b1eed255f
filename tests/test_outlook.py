"""Fixture outlook, easiest fixtures, shortlist and blank/double weeks on the invented league."""

from decimal import Decimal

import league
import pytest

from matchday.functions.columns import heat_colour, interpolate_clamped


def _rows(df, cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def D(x):
    return None if x is None else Decimal(x)


@pytest.fixture(scope="module")
def tables(spark):
    return league.fixtures(spark), league.teams(spark)


def test_heat_scale(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (2.33,), (3.0,), (5.0,), (0.0,), (9.0,), (None,)], "x double")
    got = [r[0] for r in df.select(interpolate_clamped("x")).collect()]
    assert got == [255.0, 211.25, 196.8125, 167.5, 80.0, 255.0, 80.0, None]
    text = [r[0] for r in df.select(heat_colour("x")).collect()]
    assert text[1] == "rgb(255.0, 211.25, 211.25)" and text[4] == "rgb(255.0, 80.0, 80.0)" and text[7] is None
