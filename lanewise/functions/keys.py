"""Business keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.functions.arithmetic import as_column


def prefixed_key(prefix: str, numeric_id: Column | str) -> Column:
    """Build a string key such as ``CT-42`` from a numeric master data id. Preserves nulls."""
    return F.concat(F.lit(prefix), as_column(numeric_id).cast("string"))
