"""Bucketing of numeric values into ordered, labelled ranges."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array_position, get, lit, when


@dataclass(frozen=True)
class BucketScale:
    """Ascending bucket labels and the boundaries between them. Lower bounds are inclusive."""

    labels: tuple[str, ...]
    limits: tuple[float, ...]

    def __post_init__(self) -> None:
        if not self.limits or len(self.labels) != len(self.limits) + 1:
            raise ValueError("A scale needs one limit between each two of its labels")

    def position_for(self, value: Column) -> Column:
        """Return the value's 1-based bucket index. Nulls fall through to the last bucket.

        The value is evaluated once per boundary, so pass a column, not an expensive expression.
        """
        case_expr = when(value < self.limits[0], 1)
        for position, upper_bound in enumerate(self.limits[1:], start=2):
            case_expr = case_expr.when(value < upper_bound, position)
        return case_expr.otherwise(len(self.labels))

    def label_for(self, value: Column) -> Column:
        """Return the value's bucket label."""
        return get(lit(list(self.labels)), self.position_for(value) - 1)

    def position_of(self, label: Column) -> Column:
        """Return the label's 1-based bucket index."""
        return array_position(lit(list(self.labels)), label).cast("int")


PRICE_SEGMENTS = BucketScale(("Budget", "Mid-range", "Premium"), (2000, 5000))

PRICE_BANDS = BucketScale(
    ("Até R$2k", "R$2k–4k", "R$4k–6k", "R$6k–8k", "Acima R$8k"),
    (2000, 4000, 6000, 8000),
)

DEMAND_LEVELS = BucketScale(
    ("0-100", "100-500", "500-1k", "1k-5k", "5k-10k", "10k+"),
    (100, 500, 1000, 5000, 10000),
)

HIGH_TRACTION_SALES = 500


def has_high_traction(sales: Column) -> Column:
    """Return whether a sales estimate falls in the top four demand levels."""
    return sales >= HIGH_TRACTION_SALES
