"""Eleven synthetic edge-case records whose expected results were computed by hand."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators.fact import build_enriched_fact
from lanewise.operators.star import Star
from lanewise.sources import schemas
from tests.support import make_dataframe, staging

_RECORDS = """
X01 C3 K1 Norte 200 10.00 120 2024-02-10 2024-02-13 2024-02-13 Entregado
X01 C3 K1 Norte 200 10.00 120 2024-02-10 2024-02-13 2024-02-13 Entregado
X02 C3 K1 Norte 800 20.50 500 2024-02-29 2024-03-03 2024-03-08 Entregado
X03 C2 K3 Sur    60  9.25  70 2024-04-05 2024-04-10 -          Cancelado
X04 C2 K2 Sur     0 15.00 100 2025-02-03 2025-02-07 2025-02-09 Entregado
X04 C2 K2 Sur   300 15.00 100 2025-02-03 2025-02-07 2025-02-09 Entregado
X05 C2 K2 Sur   500 12.00 250 2025-02-20 2025-02-24 2025-02-23 Entregado
X05 C2 K2 Sur   450 12.00 250 2025-02-03 2025-02-07 2025-02-06 Entregado
X06 C3 K1 Norte 100 10.00  40 -          2025-02-10 2025-02-10 Entregado
X07 C3 K1 Norte 500 30.00 270 2025-02-14 2025-02-17 2025-02-16 -
X08 C0 K9 Este   90  8.50  30 2025-03-01 2025-03-05 2025-03-05 Entregado
"""


def edge_staging(spark: SparkSession) -> DataFrame:
    """Return the edge-case records as a staging DataFrame, in arrival order."""
    columns = [name for name in schemas.RECORD.names if name != "product_id"]
    lines = _RECORDS.strip().splitlines()
    return staging(
        spark,
        [
            {name: value for name, value in zip(columns, line.split()) if value != "-"}
            for line in lines
        ],
    )


def edge_star(spark: SparkSession) -> Star:
    """Build the edge-case star schema. Carrier K9 and customer C0 are unknown; K4 has no orders."""
    carriers = [(f"K{n}", f"Carrier {n}", sla) for n, sla in enumerate([3, 4, 5, 4], 1)]
    customers = [("C2", "Retail", "Sur", 1), ("C3", "Trade", "Norte", 4)]
    return Star.of(
        spark.createDataFrame(build_enriched_fact(edge_staging(spark)).toArrow()),
        carriers=make_dataframe(spark, carriers, schemas.CARRIER),
        customers=make_dataframe(spark, customers, schemas.CUSTOMER),
    )
