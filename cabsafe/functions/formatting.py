"""Ratios, rounding and text formatting of report values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_ratio(c: Column | str, total: Column | str) -> Column:
    """``c / total * 100`` in floating point; NULL when ``total`` is 0 or NULL."""
    return F.try_divide(_col(c).cast("double"), _col(total).cast("double")) * F.lit(100.0)


def round_half_away(c: Column | str, places: int = 2) -> Column:
    """Round to ``places`` decimals, halves away from zero."""
    return F.round(_col(c).cast("double"), places)


def format_fixed(c: Column | str, places: int = 2) -> Column:
    """Fixed-point text with ``places`` decimals and no group separators; NULL stays NULL."""
    return F.round(_col(c).cast("double"), places).cast(f"decimal(38,{places})").cast("string")


def coalesce_default(c: Column | str, default=0) -> Column:
    """Replace a missing count or rank by ``default``."""
    return F.coalesce(_col(c), F.lit(default))


def stringify(c: Column | str) -> Column:
    """Force a value to text; a missing value becomes the text 'None'."""
    return F.coalesce(_col(c).cast("string"), F.lit("None"))
