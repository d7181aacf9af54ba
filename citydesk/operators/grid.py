"""Spatial binning on a square longitude-latitude grid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assign_grid_cells(complaints: DataFrame, cells_per_degree: int) -> DataFrame:
    """Add ``cell_x`` and ``cell_y``, dropping complaints with missing or out-of-range coordinates."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    valid_complaints = complaints.filter(
        latitude.between(-90, 90) & longitude.between(-180, 180)
    )
    return valid_complaints.withColumns(
        {
            "cell_x": F.floor(longitude * cells_per_degree),
            "cell_y": F.floor(latitude * cells_per_degree),
        }
    )
