"""Normalization of manually entered labels for comparison."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_label(label: Column | str) -> Column:
    """Trim the label and collate it to ignore case and accents (precomposed or combining)."""
    return F.collate(F.trim(label), "UNICODE_CI_AI")
