"""Image geometry as column arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_SIDE = 1000


def fit_within(width: Column | str, height: Column | str, max_side: int = MAX_SIDE) -> tuple[Column, Column]:
    """Aspect-preserving downscale so the longer side is at most ``max_side``.

    ``floor(side * (max_side / longer))`` in double precision, truncated and
    never rounded (so a 1062 px side comes out as 999), each side at least 1.
    Sizes that already fit are returned unchanged; nothing is upscaled.
    """
    w = F.col(width) if isinstance(width, str) else width
    h = F.col(height) if isinstance(height, str) else height
    longer = F.greatest(w, h)
    ratio = F.lit(float(max_side)) / longer.cast("double")
    fits = longer <= max_side

    def scaled(side: Column) -> Column:
        return F.greatest(F.floor(side.cast("double") * ratio), F.lit(1)).cast("int")

    return (F.when(fits, w).otherwise(scaled(w)).cast("int"),
            F.when(fits, h).otherwise(scaled(h)).cast("int"))
