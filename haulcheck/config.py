"""Business constants of the labor-correction jobs.

Every job takes these as parameters; the defaults below are the values the
reports were defined with.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Period:
    """Half-open reporting period ``[start, end)`` given as ISO dates; None leaves a side open."""

    start: str | None
    end: str | None


# Quarter reported by the three correction reports.
REPORT_PERIOD = Period("2021-01-01", "2021-04-01")
# Month covered by the two booking feeds.
BOOKING_PERIOD = Period("2021-03-01", "2021-04-01")
# No limit in time.
ALL_TIME = Period(None, None)
# Business line the reports are limited to.
BUSINESS_LINE = 62

# Activity names credited in shipment_activity.
ACTIVITY_CHARGES = "SHIPMENT CHARGES"
ACTIVITY_PRO = "PRONUM ENTRIES"
ACTIVITY_EVENTS = "EVENTS UPDATED"
ACTIVITY_BOOKED = "LOADS BOOKED"

# order_audit codes.
CATEGORY_FINANCIAL = 7
CATEGORY_STATUS = 10
ENTITY_ORDER = 1
ENTITY_LOAD = 2
APPLICATION_ORDERS = 3
APPLICATION_EXECUTION = 5
ACTION_LOAD_BOOKING = 9
ACTION_ORDER_BOOKING = 16
ITEMS_MANUAL_CHARGE = (21, 22)  # manual rate charge, manual rate cost
ITEMS_REFERENCE_NUMBER = (5, 31)  # add and update reference number
ITEM_BOOKING = 42
SOURCE_MANUAL_ENTRY = 479
SOURCES_MANUAL_EVIDENCE = (479, 3956)  # manual entry, execution
# Source systems whose audit rows are written by automation.
AUTOMATED_SOURCES = (480, 481, 2209, 2210, 3547, 4194, 5140, 5326, 5391)

# Charge-upload audit rows.
UPLOAD_FIELD = "Source System"
UPLOAD_VALUE = "Acc Uploader"
UPLOAD_BUCKET_SECONDS = 30

# Tracking-number changes captured in column_audit.
PRO_TABLE = "LOADBOOKS"
PRO_COLUMN = "CARRIERPRONUMBER"
PRO_EVIDENCE_FIELD = "Value"
PRO_EVIDENCE_PARENT_PREFIX = "T"

# Close side-effect rule: updates fewer than this many second boundaries
# before the adjusted close count as a side effect of closing.
CLOSE_TOLERANCE_SECONDS = 30
# Zone the close times are shifted to, as a UTC offset in hours.
TARGET_UTC_OFFSET = -6
# Offsets that are shifted to the target zone; any other offset is left alone.
SHIFTED_OFFSETS = (-4, -5, -7, -8, -9)

# Fallback UTC offsets by branch state when the postal code gives none.
STATE_OFFSETS = {
    -6: ("IL", "MN", "MO", "AL", "TN", "TX", "DF", "JAL", "NLE", "QUE", "MEX", "IA", "ND", "AR", "SD",
         "WI", "LA", "MS", "KS", "OK"),
    -5: ("ON", "PQ", "ME", "FL", "OH", "VA", "GA", "NJ", "NY", "SC", "QC", "MD", "MI", "CT", "IN", "PA",
         "MA", "NC", "KY", "DE"),
    -7: ("CO", "NM", "MT", "AZ", "UT", "AB"),
    -8: ("SON", "CA", "OR", "BC", "WA", "NV"),
}

# Booker text that means "see the carrier representative".
PLACEHOLDER_BOOKER = "VERIFY"
BOOKED_STATUS = "BOOKED"
# Stand-in for a missing time when taking the freshest of several stamps.
MISSING_TIMESTAMP = "1970-01-01 00:00:00"
