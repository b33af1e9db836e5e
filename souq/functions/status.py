"""Order status vocabulary.

Status is free text in English and Arabic and is never translated.  Several
screens decide "completed" differently; each rule is kept under its own name
because each one changes a reported number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from souq.functions.text import col, js_trim

# Arabic status fragments: handed over, delivered, cancelled, refused,
# shipping, distribution, warehouse.
HANDED_OVER = "تسليم"
DELIVERED_AR = "توصيل"
CANCELLED_AR = "ملغي"
REFUSED_AR = "رفض"
IN_TRANSIT_AR = ("شحن", "توزيع", "مخزن")

# Whole Arabic values: "handed over", "delivered", "complete".
STATUS_HANDED_OVER = "تم التسليم"
STATUS_DELIVERED = "تم التوصيل"
STATUS_COMPLETE = "مكتمل"

# Cash states stored in the order payload: remitted to the till, pending.
REMITTED = "تم التوريد للخزينة"
PENDING = "معلق"

# Default status for new order requests: "processing".
PROCESSING_AR = "قيد المعالجة"


def completed_portal(status: Column | str) -> Column:
    """Customer portal rule: lower-cased, untrimmed, exact or containing 'handed over'."""
    s = F.lower(col(status))
    return s.isin("delivered", "completed", STATUS_HANDED_OVER, STATUS_COMPLETE) | s.contains(HANDED_OVER)


def completed_admin(status: Column | str) -> Column:
    """Admin list rule: trimmed and lower-cased, exact values only."""
    s = F.lower(js_trim(col(status)))
    return s.isin("delivered", "completed", STATUS_COMPLETE, STATUS_HANDED_OVER)


def completed_arabic_exact(status: Column | str) -> Column:
    s = col(status)
    return s.isin(STATUS_HANDED_OVER, STATUS_DELIVERED)


def completed_arabic_contains(status: Column | str) -> Column:
    s = col(status)
    return s.contains(STATUS_HANDED_OVER) | s.contains(STATUS_DELIVERED)


def status_class(status: Column | str) -> Column:
    """Display class; the first matching fragment wins, English values are 'other'."""
    s = col(status)
    return (
        F.when(s.contains(HANDED_OVER) | s.contains(DELIVERED_AR), "delivered")
        .when(s.contains(CANCELLED_AR) | s.contains(REFUSED_AR), "cancelled")
        .when(s.contains(IN_TRANSIT_AR[0]) | s.contains(IN_TRANSIT_AR[1]) | s.contains(IN_TRANSIT_AR[2]), "in_transit")
        .otherwise("other")
    )
