"""Binning of numeric values into labelled bands."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bands:
    """Ascending band ``labels``, with the inclusive lower bound of each band after the first in ``starts``."""

    labels: Sequence[str]
    starts: Sequence[float]
    if_null: str

    def __post_init__(self) -> None:
        if len(self.starts) != len(self.labels) - 1 or list(self.starts) != sorted(
            set(self.starts)
        ):
            raise ValueError("every band but the first needs a start, in rising order")

    def label(self, value: Column) -> Column:
        """Return the label of the band that contains ``value``."""
        result = F.when(value.isNull(), self.if_null)
        for label, upper_bound in zip(self.labels, self.starts):
            result = result.when(value < upper_bound, label)
        return result.otherwise(self.labels[-1])


# Product price and rating bands. Nulls map to an existing band rather than a separate one.
PRICE_BANDS = Bands(
    ("Budget", "Mid-Range", "Premium"), starts=(20, 100), if_null="Premium"
)
RATING_BANDS = Bands(
    ("Poor", "Average", "Good", "Excellent"), starts=(2.5, 3.5, 4.5), if_null="Poor"
)
