"""Title families: the coarse grouping of raw title types used to partition
the curated titles table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw title types of each family, matched case-sensitively.  ``tvMiniSeri``
# is ``tvMiniSeries`` cut to the ten characters of the original VARCHAR(10)
# column; both spellings belong to the same family.  Any other value, null
# included, falls in DEFAULT_FAMILY.
FAMILIES: dict[str, tuple[str, ...]] = {
    "movie": ("movie", "tvMovie"),
    "short": ("short", "tvShort", "tvMiniSeries", "tvMiniSeri", "video"),
    "series": ("tvSeries", "tvEpisode", "tvSpecial", "tvPilot"),
}
DEFAULT_FAMILY = "game"

SERIES_TYPES = ("tvSeries", "tvMiniSeries")


def family_of(type_col: Column | str = "type",
              families: dict[str, tuple[str, ...]] | None = None,
              default: str = DEFAULT_FAMILY) -> Column:
    """meta_type of a raw title type."""
    col = F.col(type_col) if isinstance(type_col, str) else type_col
    mapping = families or FAMILIES
    expr = None
    for family, types in mapping.items():
        cond = col.isin(list(types))
        expr = F.when(cond, F.lit(family)) if expr is None else expr.when(
            cond, F.lit(family))
    return expr.otherwise(F.lit(default))
