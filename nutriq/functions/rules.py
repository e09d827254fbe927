"""Validation rules for product rows.

Every predicate yields true or false, never null, so predicates can be safely negated, counted and combined.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, expr

from nutriq.schema import FEATURES, MAX_CODE_LENGTH


def _any_feature(template: str) -> str:
    return " OR ".join(f"({template.format(feature)})" for feature in FEATURES)


def _every_feature(template: str) -> str:
    return " AND ".join(f"({template.format(feature)})" for feature in FEATURES)


def _exceeds(value: str, bound: str) -> str:
    # Spark orders NaN above every number, so it must be excluded explicitly.
    return f"NOT isnan({value}) AND {value} > {bound}"


_FINITE = "abs({0}) < double('Infinity')"
_BAD_CODE = f"code IS NULL OR length(code) > {MAX_CODE_LENGTH}"

# Conditions that flag invalid feature values, in the order they are checked during cleaning.
VALUE_RULES = {
    "nulls": _any_feature("{0} IS NULL OR isnan({0})"),
    "negative": _any_feature("{0} < 0"),
    "zeros": _every_feature("{0} = 0"),
    "sugar_gt_carbs": _exceeds("sugars_100g", "carbohydrates_100g"),
    "macro_sum": _exceeds("(fat_100g + carbohydrates_100g) + proteins_100g", "100"),
}
ROW_RULES = {"bad_code": _BAD_CODE, **VALUE_RULES}


def holds(condition: str) -> Column:
    """Evaluate a SQL condition, treating null as false."""
    return expr(f"coalesce({condition}, false)")


def first_match(conditions: Mapping[str, str]) -> Column:
    """Return the name of the first matching SQL condition, or null if none matches."""
    return expr(
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN '{name}'" for name, condition in conditions.items()
        )
        + " END"
    )


def all_matches(conditions: Mapping[str, str]) -> Column:
    """Return the names of all matching SQL conditions as an array."""
    return array_compact(
        array(
            *[
                expr(f"if({condition}, '{name}', NULL)")
                for name, condition in conditions.items()
            ]
        )
    )


def has_valid_code() -> Column:
    """Return whether `code` is non-null and within the length limit. Empty and blank codes are valid."""
    return expr(f"NOT ({_BAD_CODE})")


def has_valid_values() -> Column:
    """Return whether the seven features pass all value rules."""
    return first_match(VALUE_RULES).isNull()


def is_valid_row() -> Column:
    """Return whether both the code and the feature values are valid."""
    return has_valid_code() & has_valid_values()


def complete() -> Column:
    """Return whether every feature is non-null. NaN and infinities count as present."""
    return expr(_every_feature("{0} IS NOT NULL"))


def all_finite() -> Column:
    """Return whether every feature is non-null and finite, so the row can be used as a feature vector."""
    return expr(_every_feature("{0} IS NOT NULL AND " + _FINITE))


def all_finite_non_negative() -> Column:
    """Return whether every feature is non-null, finite and non-negative."""
    return expr(_every_feature("{0} IS NOT NULL AND {0} >= 0 AND " + _FINITE))


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinities with null, keeping the column name."""
    return expr(f"if({_FINITE.format(column)}, {column}, NULL) AS {column}")
