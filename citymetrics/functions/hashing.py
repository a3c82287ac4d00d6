"""Repeatable pseudo-random numbers derived from row keys.

``rand(seed)`` depends on how rows are spread over partitions, so placeholder
values would change from run to run.  Hashing the key instead gives the same
value for the same key on every run, on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(low: float, high: float, tag: str, *keys: Column) -> Column:
    """A value spread uniformly over [low, high], fixed by the keys and a tag.

    The first 8 hex digits of the MD5 of ``key|key|tag`` give an integer in
    [0, 2^32), scaled onto the interval.  Different tags draw independent values
    for the same key.
    """
    digest = F.md5(F.concat_ws("|", *[k.cast("string") for k in keys], F.lit(tag)))
    unit = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
    return F.lit(low) + unit * F.lit(high - low)
