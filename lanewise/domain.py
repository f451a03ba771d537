"""Business constants: labels, dates and targets."""

from datetime import date
from typing import NamedTuple

# Shipment status values used by the source systems.
DELIVERED = "Entregado"
CANCELLED = "Cancelado"
UNKNOWN_STATUS = "Desconocido"

# Values of the fact table's sla_flag column.
ON_TIME = "A Tiempo"
LATE = "Atrasado"
PENDING = "En Tránsito / Pendiente"

# A lane is one carrier's service into one destination region.
LANE_KEYS = ("dest_region", "carrier_id")

# Target on-time delivery rate.
ON_TIME_TARGET = 0.9

# Window size of the carrier moving average, in orders.
MOVING_AVERAGE_ORDERS = 30


class DateRange(NamedTuple):
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date


# Date range covered by the calendar dimension.
CALENDAR = DateRange(date(2024, 1, 1), date(2026, 12, 31))

# Last day of the closed accounting period, and the calendar range up to that day.
REPORTING_DATE = date(2026, 6, 30)
REPORTING_PERIOD = DateRange(CALENDAR.first, REPORTING_DATE)
