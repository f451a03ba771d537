"""CSV import and export for staging and star schema tables, with English or Spanish headers."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lanewise.domain import CALENDAR, DateRange
from lanewise.operators.star import Star
from lanewise.sources import schemas
from lanewise.sources.concurrency import run_concurrently
from lanewise.sources.csv_files import read_csv, write_csv
from lanewise.sources.warehouse import DIMENSION_SCHEMAS, TABLE_FOLDERS

# Column names that Spanish-language exports and dashboards use.
SPANISH_HEADERS = {
    "order_id": "id_pedido",
    "customer_id": "id_cliente",
    "product_id": "id_producto",
    "carrier_id": "id_transportista",
    "dest_region": "region_destino",
    "sales_amount": "monto_venta",
    "shipping_cost": "costo_envio",
    "product_cost": "costo_producto",
    "order_date": "fecha_pedido",
    "promised_date": "fecha_promesa",
    "delivered_date": "fecha_entrega",
    "status": "estado_envio",
    "actual_days": "dias_transcurridos_reales",
    "promised_days": "dias_prometidos",
    "sla_flag": "indicador_cumplimiento",
    "margin": "margen_operativo_pedido",
    "purchase_seq": "orden_compra_cliente",
    "moving_avg_days": "avg_movil_dias_entrega",
    "segment": "segmento",
    "tenure_years": "antiguedad_años",
    "category": "categoria",
    "subcategory": "subcategoria",
    "base_price": "precio_base",
    "base_cost": "costo_base",
    "carrier_name": "nombre",
    "sla_days": "sla_dias",
    "date": "fecha",
    "year": "año",
    "quarter": "trimestre",
    "month": "mes_num",
    "month_name": "mes_nombre",
    "iso_week": "semana_año",
    "day_name": "dia_semana",
}
# Only the carrier table uses a shortened header for its key column.
SPANISH_CARRIER_HEADERS = SPANISH_HEADERS | {"carrier_id": "id"}


def get_header_mapping(table: str, spanish: bool) -> Mapping[str, str]:
    """Return the mapping from column names to CSV headers for ``table``."""
    if not spanish:
        return {}
    return SPANISH_CARRIER_HEADERS if table == "carriers" else SPANISH_HEADERS


def read_staging(
    spark: SparkSession,
    path: str,
    spanish: bool = False,
    schema: StructType = schemas.RECORD,
) -> DataFrame:
    """Read raw shipment records from CSV, leaving dates as strings.

    A twelve-column export has no ingestion order, so clean it with ``arrival=None``.
    """
    return read_csv(spark, path, schema, get_header_mapping("staging", spanish))


def write_star_csv(star: Star, folder: str, spanish: bool = False) -> None:
    """Overwrite the CSV exports of the fact table and the four dimensions in ``folder``."""
    write_tasks = [
        partial(
            write_csv,
            getattr(star, table),
            f"{folder}/{name}",
            get_header_mapping(table, spanish),
        )
        for table, name in TABLE_FOLDERS.items()
    ]
    run_concurrently(star.fact.sparkSession, write_tasks)


def read_star_csv(
    spark: SparkSession,
    folder: str,
    spanish: bool = False,
    fact_schema: StructType = schemas.BASIC_FACT,
    names: Mapping[str, str] = TABLE_FOLDERS,
    date_range: DateRange = CALENDAR,
) -> Star:
    """Read a star schema from CSV. ``names`` maps each table to its path within ``folder``."""
    table_schemas = {"fact": fact_schema, **DIMENSION_SCHEMAS}

    def read_table(table: str) -> DataFrame:
        path = f"{folder}/{names[table]}"
        return read_csv(
            spark, path, table_schemas[table], get_header_mapping(table, spanish)
        )

    return Star(read_table, date_range)
