"""Tolerances and rounding helpers that keep floating-point noise out of results.

Floating-point sums depend on summation order, and therefore on partitioning. Ranks and ties are
decided at a precision much coarser than that noise.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Two squared distances tie when they differ by less than this fraction of the squared norms.
TIE_TOLERANCE = 1e-12
NOISE_FLOOR = 1e-9
WEIGHT_DECIMALS = 12
DISTANCE_DECIMALS = 9


def rounded_sort_key(sql: str, decimals: int) -> str:
    """Return SQL that sorts like ``round(sql, decimals)`` but avoids slow decimal arithmetic."""
    return f"rint(({sql}) * 1e{decimals}D)"


def denoised(name: str, floor: float = NOISE_FLOOR) -> Column:
    """Return the named column with values below ``floor`` set to 0."""
    return expr(f"IF(`{name}` < {floor}D, 0D, `{name}`) AS `{name}`")
