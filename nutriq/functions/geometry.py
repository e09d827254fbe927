"""SQL expressions for feature scaling and distances.

They are built as strings because a model has dozens of terms, and each Column operator is a call into the JVM.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from nutriq.schema import FEATURES


def literal(value: float) -> str:
    """Format `value` as a SQL double literal without losing precision."""
    return f"double('{float(value)!r}')"


def safe_divide(value: str, divisor: str) -> str:
    """Build SQL for `value / divisor`. A zero divisor indicates a constant feature and yields 0."""
    return f"if({divisor} = 0, 0D, {value} / {divisor})"


def squared_distance(left: Iterable[str], right: Iterable[str]) -> str:
    """Build SQL for the squared Euclidean distance between two lists of coordinates."""
    return " + ".join(f"pow({a} - {b}, 2)" for a, b in zip(left, right, strict=True))


def feature_fields(struct: str) -> list[str]:
    """Return the qualified names of a struct's seven feature fields."""
    return [f"{struct}.{feature}" for feature in FEATURES]


def scale_features(divisors: Iterable[str]) -> dict[str, Column]:
    """Divide each feature by its divisor and return the expressions keyed by output column name.

    Nulls are coalesced to 0, so the generated code avoids a null check in every distance term.
    """
    pairs = zip(FEATURES, divisors, strict=True)
    return {
        f"_scaled_{feature}": expr(f"coalesce({safe_divide(feature, divisor)}, 0D)")
        for feature, divisor in pairs
    }
