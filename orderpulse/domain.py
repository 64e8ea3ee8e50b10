"""Business constants of the delivery service."""

from datetime import timedelta
from typing import NamedTuple


class Position(NamedTuple):
    """Geographic coordinates in degrees."""

    lat: float
    lon: float


# Order statuses in their normal lifecycle sequence.
LIFECYCLE = (
    "PLACED_ORDER",
    "ORDER_CONFIRMED",
    "BEING_PREPARED",
    "BEING_COOKED",
    "OUT_FOR_DELIVERY",
    "DELIVERED",
)
(
    PLACED_ORDER,
    ORDER_CONFIRMED,
    BEING_PREPARED,
    BEING_COOKED,
    OUT_FOR_DELIVERY,
    DELIVERED,
) = LIFECYCLE
KITCHEN_STATUSES = LIFECYCLE[:4]

# Status reported by a courier's tracker between departure and delivery.
IN_TRANSIT = "IN_TRANSIT"

# Courier origin and the speed assumed for travel estimates.
KITCHEN_POSITION = Position(lat=12.978268132410502, lon=77.59408889388118)
COURIER_SPEED_KMH = 150.0

# A status joins to an order if their event times are within the window and neither arrived after the grace period.
JOIN_WINDOW = timedelta(hours=2)
JOIN_GRACE_PERIOD = timedelta(hours=4)

# How long an order may stay in one status before it counts as stuck.
STUCK_AFTER = timedelta(seconds=60)

# Polling interval for checking whether buffered events are due, and retention period of the serving tables.
POLL_INTERVAL = timedelta(seconds=10)
RETENTION = timedelta(days=1)
