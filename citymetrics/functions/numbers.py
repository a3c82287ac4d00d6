"""Reading measure text as numbers, and exact rounded means.

Landed measures are text.  A measure is the number its text spells once
surrounding spaces are trimmed: an optional sign, digits with an optional
decimal part, an optional exponent, or NaN / Infinity in any letter case.
Anything else (``12,5``, ``≈14``, ``n/a``, ``-``, empty text) is NULL.  The
pattern test keeps Spark's own cast from accepting forms such as ``1d``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal or scientific notation, e.g. 12, -0.5, 1e3, 2.5E-2.
_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_measure(text: Column) -> Column:
    """Double value of a measure given as text (or any type), NULL if not a number."""
    t = F.trim(text.cast("string"))
    low = F.lower(t)
    return (
        F.when(t.rlike(_DECIMAL_PATTERN), t.try_cast("double"))
        .when(low == F.lit("nan"), F.lit(float("nan")))
        .when(low.isin("infinity", "+infinity"), F.lit(float("inf")))
        .when(low == F.lit("-infinity"), F.lit(float("-inf")))
        .otherwise(F.lit(None).cast("double"))
    )


# Values below the first bound are summed as whole millionths.  Larger ones, below the second, are
# split into whole millions and the rest, so that all sums stay fast 64-bit integers.
_COMMON, _EXACT = "1e6D", "1e20D"
_PARTS = "nkuhs"


def _sums(column: str) -> dict[str, str]:
    """Aggregates that a rounded mean is made of; all of them can be added up across groups."""
    c = f"`{column}`"
    large, decimal = f"abs({c}) >= {_COMMON} AND abs({c}) < {_EXACT}", f"try_cast({c} AS DECIMAL(26,6))"
    # Exact for values with up to six decimals, and much faster than a decimal.
    common = f"CAST({c} * 1e6D + CASE WHEN {c} < 0 THEN -0.5D ELSE 0.5D END AS BIGINT)"
    micros = (
        f"CASE WHEN abs({c}) < {_COMMON} THEN {common} "
        f"WHEN {large} THEN CAST({decimal} % 1000000 * 1000000 AS BIGINT) ELSE 0L END"
    )
    return {
        "n": f"count({c})",
        "k": f"count(CASE WHEN abs({c}) < {_EXACT} THEN 1 END)",
        "u": f"try_sum({micros})",
        "h": f"try_sum(CASE WHEN {large} THEN {decimal} div 1000000 ELSE 0L END)",
        "s": f"sum({c})",
    }


def _mean(n: str, k: str, u: str, h: str, s: str) -> Column:
    total = f"(CAST({u} AS DECIMAL(37,0)) + CAST({h} AS DECIMAL(20,0)) * 1000000000000)"
    doubled = f"CAST(2 * abs({total}) + {n} * 10000 AS DECIMAL(38,0))"
    step = f"CAST({n} * 20000 AS DECIMAL(20,0))"
    cents = f"CAST(({doubled} - {doubled} % {step}) / {step} AS DECIMAL(30,0))"
    return F.expr(
        f"""CASE
          WHEN {n} = 0 THEN CAST(NULL AS DOUBLE)
          WHEN {k} = {n} AND {u} IS NOT NULL AND {h} IS NOT NULL THEN sign({total}) * CAST({cents} * 0.01 AS DOUBLE)
          ELSE round({s} / {n}, 2)
        END"""
    )


def mean_parts(column: str, prefix: str | None = None) -> list[Column]:
    """Partial aggregates from which :func:`mean_from_parts` finishes the rounded mean.

    ``<prefix>_n``: non-NULL values; ``<prefix>_k``: values that fit the exact path;
    ``<prefix>_u`` and ``<prefix>_h``: their sum in millionths and further whole millions; ``<prefix>_s``: the plain floating sum.  All are plain sums or counts, so
    they merge across tasks, batches and restarts (see :func:`merged_parts`).
    """
    return [F.expr(sql).alias(f"{prefix or column}_{part}") for part, sql in _sums(column).items()]


def merged_parts(prefix: str) -> list[Column]:
    """Aggregates that add up the :func:`mean_parts` of several groups, under the same names."""
    return [F.try_sum(f"{prefix}_{part}").alias(f"{prefix}_{part}") for part in _PARTS]


def mean_from_parts(prefix: str) -> Column:
    """Mean rounded half away from zero to 2 decimals, from :func:`mean_parts` columns.

    Gives exactly what :func:`rounded_mean` gives over the same values.
    """
    return _mean(*[f"`{prefix}_{part}`" for part in _PARTS])


def rounded_mean(column: str) -> Column:
    """Aggregate: mean of a double column rounded half away from zero to 2 decimals.

    Every value is first taken to 6 decimals and summed exactly as an integer
    count of millionths; the rounding is then done in whole numbers, so
    ties such as 12.005 round up on every engine and for any partitioning.  A
    group holding NaN, an infinity or a value from 10^20 on takes the floating mean,
    rounded; a group without values gives NULL.  All parts are ordinary partial
    aggregates, so the plan keeps its map-side combine.
    """
    return _mean(*_sums(column).values())
