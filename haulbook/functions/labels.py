"""Expressions that label rows based on SQL conditions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def first_matching_label(conditions: Mapping[str, str]) -> Column:
    """Return the label of the first matching SQL condition, or null if none match."""
    branches = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in conditions.items()
    )
    return expr(f"CASE {branches} END")


def all_matching_labels(conditions: Mapping[str, str]) -> Column:
    """Return the labels of all matching SQL conditions as an array, preserving input order."""
    labels = ", ".join(
        f"if({condition}, '{label}', '')" for label, condition in conditions.items()
    )
    return expr(f"array_remove(array({labels}), '')")
