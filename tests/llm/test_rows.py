"""Test the row keys that operators use to identify rows."""

import pytest
from pyspark.sql import functions as F

from lanewise.llm.common.rows import row_key


@pytest.mark.parametrize("doc_id", [None, 0])
def test_distinct_texts_with_same_doc_id_get_distinct_keys(spark, doc_id):
    text = F.md5((F.col("id") % 400_000).cast("string"))
    docs = spark.range(500_000).select(
        F.lit(doc_id).alias("doc_id"), text.alias("text")
    )
    assert docs.select(row_key()).distinct().count() == 400_000
