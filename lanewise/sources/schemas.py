"""Explicit schemas for all input and star schema tables. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
MONEY = DecimalType(18, 2)
MARGIN = DecimalType(20, 2)
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def column_types(schema: StructType) -> dict[str, DataType]:
    """Map each column name to its data type, in schema order."""
    return {field.name: field.dataType for field in schema}


def validate_schema(table: str, actual: StructType, expected: StructType) -> None:
    """Raise :class:`SchemaError` unless ``actual`` has each expected column with the right type."""
    actual_types = column_types(actual)
    errors = []
    for name, expected_type in column_types(expected).items():
        if name not in actual_types:
            errors.append(f"{name} is missing")
        elif actual_types[name] != expected_type:
            errors.append(
                f"{name} is {actual_types[name].simpleString()}, not {expected_type.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")


# The twelve fields of a raw shipment record. Dates are still unvalidated strings.
RECORD = build_schema(
    order_id=TEXT,
    customer_id=TEXT,
    product_id=TEXT,
    carrier_id=TEXT,
    dest_region=TEXT,
    sales_amount=MONEY,
    shipping_cost=MONEY,
    product_cost=MONEY,
    order_date=TEXT,
    promised_date=TEXT,
    delivered_date=TEXT,
    status=TEXT,
)
DATE_COLUMNS = ("order_date", "promised_date", "delivered_date")

STAGING = build_schema(ingest_seq=LONG, **column_types(RECORD), received_at=TIMESTAMP)
BATCH = build_schema(batch_seq=LONG, **column_types(RECORD), received_at=TIMESTAMP)
CSV_LINES = build_schema(line_id=LONG, file_name=TEXT, line_no=INT, line_text=TEXT)

CUSTOMER = build_schema(customer_id=TEXT, segment=TEXT, region=TEXT, tenure_years=INT)
CUSTOMER_UPDATES = build_schema(
    update_seq=LONG, **column_types(CUSTOMER), effective_date=DATE
)
PRODUCT = build_schema(
    product_id=TEXT, category=TEXT, subcategory=TEXT, base_price=MONEY, base_cost=MONEY
)
CARRIER = build_schema(carrier_id=TEXT, carrier_name=TEXT, sla_days=INT)
CALENDAR = build_schema(
    date=DATE,
    year=INT,
    quarter=INT,
    month=INT,
    month_name=TEXT,
    iso_week=INT,
    day_name=TEXT,
)

BASIC_FACT = build_schema(
    **(column_types(RECORD) | dict.fromkeys(DATE_COLUMNS, DATE)),
    actual_days=INT,
    promised_days=INT,
    sla_flag=TEXT,
    margin=MARGIN,
)
# The basic fact columns, preceded by the source staging record's sequence number for lineage.
TRACED_FACT = build_schema(ingest_seq=LONG, **column_types(BASIC_FACT))
ENRICHED_FACT = build_schema(
    order_id=TEXT,
    customer_id=TEXT,
    product_id=TEXT,
    carrier_id=TEXT,
    dest_region=TEXT,
    order_date=DATE,
    promised_date=DATE,
    delivered_date=DATE,
    status=TEXT,
    sla_flag=TEXT,
    sales_amount=MONEY,
    shipping_cost=MONEY,
    product_cost=MONEY,
    margin=MARGIN,
    actual_days=INT,
    promised_days=INT,
    purchase_seq=LONG,
    moving_avg_days=DOUBLE,
)

TICKETS = build_schema(
    ticket_id=LONG,
    order_id=TEXT,
    opened_at=TIMESTAMP,
    channel=TEXT,
    topic=TEXT,
    support_cost=MONEY,
)
REDISPATCHES = build_schema(
    redispatch_id=LONG,
    order_id=TEXT,
    carrier_id=TEXT,
    dispatch_date=DATE,
    redispatch_cost=MONEY,
)
PENALTY_TERMS = build_schema(
    terms_id=LONG,
    carrier_id=TEXT,
    valid_from=DATE,
    valid_to=DATE,
    daily_rate=MONEY,
    order_cap=MONEY,
    monthly_cap_share=DecimalType(5, 4),
)

INPUTS = {
    "staging_shipments": STAGING,
    "staging_batch": BATCH,
    "staging_csv_lines": CSV_LINES,
    "customer_master": CUSTOMER,
    "customer_updates": CUSTOMER_UPDATES,
    "product_master": PRODUCT,
    "carrier_master": CARRIER,
    "support_tickets": TICKETS,
    "redispatches": REDISPATCHES,
    "carrier_penalty_terms": PENALTY_TERMS,
}
