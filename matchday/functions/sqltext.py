"""Pieces of SQL text shared by the reference SQL kept beside the queries.

The reference SQL states a query's result independently of the DataFrame code
(for DuckDB, over the same tables registered as views).  DuckDB divides
decimals in floating point, so exact rounding is written with integers.
"""

from __future__ import annotations


def half_up(num: str, den: str, places: int, precision: int = 10) -> str:
    """``num / den`` rounded half away from zero to ``places``, for integer ``num`` and positive ``den``."""
    scale = 10**places
    unit = "0." + "0" * (places - 1) + "1" if places else "1"
    return (
        f"CAST(CAST(sign({num}) * ((2 * {scale} * abs(CAST({num} AS HUGEINT)) + ({den})) // (2 * ({den}))) "
        f"AS DECIMAL(38,0)) * {unit} AS DECIMAL({precision},{places}))"
    )
