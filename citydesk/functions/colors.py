"""Color expressions for the complaint map."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Red, green and blue mark a district's top three categories; all others are gray.
RANK_COLORS = ((255, 0, 0), (0, 128, 0), (0, 0, 255))
OTHER_COLOR = (160, 160, 160)


def rgb_to_hex(color: Column) -> Column:
    """Format a ``[red, green, blue]`` array as lowercase ``#rrggbb``."""
    return F.format_string("#%02x%02x%02x", color[0], color[1], color[2])


def rank_color(rank: Column) -> Column:
    """Return the ``[red, green, blue]`` color for category rank 1, 2 or 3, or gray otherwise."""
    return _select_by_rank(
        rank, [F.lit(list(color)) for color in (*RANK_COLORS, OTHER_COLOR)]
    )


def rank_color_hex(rank: Column) -> Column:
    """Return :func:`rank_color` as ``#rrggbb``, formatted once at planning time, not per row."""
    return _select_by_rank(
        rank, [rgb_to_hex(F.lit(list(color))) for color in (*RANK_COLORS, OTHER_COLOR)]
    )


def _select_by_rank(rank: Column, choices: list[Column]) -> Column:
    *ranked, default = choices
    return F.coalesce(F.get(F.array(*ranked), (rank - 1).cast("int")), default)
