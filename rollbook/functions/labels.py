"""Expressions that map codes to labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import when

Labels = Mapping[str, str] | Mapping[int, str]


def decode(code: Column, labels: Labels) -> Column:
    """Map a code to its label, returning null for unmapped codes."""
    (first_code, first_label), *others = labels.items()
    label = when(code == first_code, first_label)
    for other_code, other_label in others:
        label = label.when(code == other_code, other_label)
    return label


def recode(code: Column, labels: Labels) -> Column:
    """Map a code to its label, passing unmapped codes through as strings."""
    return decode(code, labels).otherwise(code.cast("string"))
