"""Column expressions shared by the loads and reports.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so that
it runs inside whole-stage code generation; nothing calls back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display labels of the four player positions, by element_type 1 to 4.
POSITION_LABELS = {1: "Goal Keeper", 2: "Defender", 3: "Midfielder", 4: "Forward"}

# Row colours of the transfer table: goalkeepers, defenders, midfielders, and the
# colour used for every other position.
POSITION_COLOURS = {
    1: "rgb(102, 204, 255)",
    2: "rgb(204, 255, 204)",
    3: "rgb(255, 255, 204)",
}
OTHER_POSITION_COLOUR = "rgb(255, 204, 255)"

# First cell of a heat-coloured row (the team name column) is always white.
WHITE = "rgb(255, 255, 255)"

# Heat scale: difficulty 1 maps to green/blue level 255 and difficulty 5 to 80.
HEAT_X = (1.0, 5.0)
HEAT_Y = (255.0, 80.0)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def div_round(num: Column | str, den: Column | str, places: int, num_scale: int = 0) -> Column:
    """``num / den`` computed exactly in decimals and rounded half away from zero.

    Both sides are cast to 18-digit decimals, so Spark's decimal division keeps
    at least 19 fraction digits and the final ``round`` sees an exact quotient
    for any realistic divisor.  A zero divisor gives NULL (ANSI off) or raises
    (ANSI on), as Spark's own division does.
    """
    n = col_of(num).cast(f"decimal(18,{num_scale})")
    d = col_of(den).cast("decimal(18,0)")
    return F.round(n / d, places)


def as_decimal(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    return col_of(c).cast(f"decimal({precision},{scale})")


def exact_mean_round(values: Column | str, places: int) -> Column:
    """Aggregate: exact mean of non-null integers, rounded half away from zero."""
    v = col_of(values)
    return F.round(F.sum(v).cast("decimal(18,0)") / F.count(v).cast("decimal(18,0)"), places)


def row_digest(columns: Sequence[str]) -> Column:
    """128 bits that stand for a row's values in ``columns``, nulls equal to each other and texts compared exactly.

    Comparing wide rows by their digests keeps the rows themselves out of shuffles
    and sorts.  The hash skips nulls, so their places are hashed as well.
    """
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return F.struct(F.xxhash64(nulls, *columns).alias("a"), F.xxhash64(*reversed(columns), nulls).alias("b"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(ts)) / 86400).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """An instant truncated to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(col_of(ts)) / 3600) * 3600)


def position_label(element_type: Column | str) -> Column:
    """1 to 4 become the position names; anything else is NULL."""
    et = col_of(element_type)
    expr = None
    for k, label in POSITION_LABELS.items():
        expr = F.when(et == k, F.lit(label)) if expr is None else expr.when(et == k, F.lit(label))
    return expr


def position_colours(element_type: Column | str, n: int = 8) -> Column:
    """``n`` copies of the row colour of a position (unknown positions get the last colour)."""
    et = col_of(element_type)
    colour = F.when(et == 1, POSITION_COLOURS[1])
    colour = colour.when(et == 2, POSITION_COLOURS[2]).when(et == 3, POSITION_COLOURS[3])
    colour = colour.otherwise(OTHER_POSITION_COLOUR)
    return F.array_repeat(colour, n)


def format_thousands(c: Column | str) -> Column:
    """An integer with a comma every three digits: -1234 becomes '-1,234'."""
    return F.format_number(col_of(c).cast("long"), 0)


def interpolate_clamped(x: Column | str, xs=HEAT_X, ys=HEAT_Y) -> Column:
    """Linear map of ``x`` from ``xs`` to ``ys``, clamped at both ends; NULL stays NULL."""
    v = col_of(x).cast("double")
    clamped = F.least(F.greatest(v, F.lit(xs[0])), F.lit(xs[1]))
    step = (ys[0] - ys[1]) / (xs[1] - xs[0])
    return F.when(v.isNotNull(), F.lit(ys[0]) - F.lit(step) * (clamped - F.lit(xs[0])))


def heat_colour(x: Column | str) -> Column:
    """'rgb(255.0, G, G)' for a difficulty, G written as the shortest round-trip double."""
    g = interpolate_clamped(x).cast("string")
    return F.when(g.isNotNull(), F.concat(F.lit("rgb(255.0, "), g, F.lit(", "), g, F.lit(")")))


def heat_colours(*metrics: Column | str) -> Column:
    """A white cell followed by one heat colour per metric."""
    return F.array(F.lit(WHITE), *[heat_colour(m) for m in metrics])


def replace_apostrophes(c: Column | str) -> Column:
    """Each apostrophe becomes a space; nothing else in the text changes."""
    return F.translate(col_of(c), "'", " ")


def strict_decimal(text: Column | str, precision: int = 12, scale: int = 4) -> Column:
    """Numeric text (quoted or bare in the payload) to an exact decimal, never via double."""
    return F.trim(col_of(text)).try_cast(f"decimal({precision},{scale})")


def strict_whole(text: Column | str, kind: str) -> Column:
    """Numeric text to an exact ``int`` or ``bigint``; NULL if it has a fraction or doesn't fit."""
    number = F.trim(col_of(text)).try_cast("decimal(38,10)")
    return F.when(number == F.floor(number), number.try_cast(kind))
