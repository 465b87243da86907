"""Column expressions for typed events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwarden.functions.clock import event_date
from stockwarden.functions.logic import decode, null_as_zero, widen_to_decimal
from stockwarden.policy import Policy
from stockwarden.vocabulary import (
    DELIVERY,
    LATERAL,
    RETURN,
    SALE,
    SESSION_TAG_BY_EVENT_TYPE,
    SNAPSHOT,
)

# Captures the last underscore-delimited segment of a session id that has exactly eight digits.
_SESSION_DAY_PATTERN = r"(?s)\A(?:.*_)?([0-9]{8})(?:_|\z)"


def is_type(*event_types: str) -> Column:
    """Check whether the event has one of the given types; null if ``event_type`` is null."""
    return F.col("event_type").isin(*event_types)


def canonical_product(policy: Policy) -> Column:
    """Return the event's current product id, resolving aliases."""
    return decode("product_id", policy.product_aliases, F.col("product_id"))


def own_stock_change() -> Column:
    """Return the event's stock delta at the reporting node as a wide decimal; 0 if unknown."""
    transferred = F.col("units_transferred").cast("bigint")
    return null_as_zero(
        F.when(is_type(SALE), -widen_to_decimal("units_sold"))
        .when(is_type(RETURN), F.col("units_rto"))
        .when(is_type(DELIVERY), transferred)
        .when(is_type(LATERAL), -transferred)
    )


def row_hash(timestamp_col: str = "event_timestamp") -> Column:
    """Return a short hash of the event's id, node, product and timestamp."""
    parts = ("event_id", "node_id", "product_id", F.col(timestamp_col).cast("string"))
    text = F.concat_ws("|", *(F.coalesce(part, F.lit("")) for part in parts))
    return F.substring(F.md5(text), 1, 16)


def format_date_key(day: Column) -> Column:
    """Format a date as the ``yyyyMMdd`` key used in session ids."""
    return F.replace(day.cast("string"), F.lit("-"))


def session_key() -> Column:
    """Derive the session id from the event's node, timestamp and type; null if any is unknown."""
    hour_minute = F.hour("event_timestamp") * 100 + F.minute("event_timestamp")
    snapshot_tag = F.concat(F.lit("SNAP_"), F.lpad(hour_minute.cast("string"), 4, "0"))
    tag = F.when(is_type(SNAPSHOT), snapshot_tag).otherwise(
        decode("event_type", SESSION_TAG_BY_EVENT_TYPE)
    )
    return F.concat(
        F.lit("SES_"),
        "node_id",
        F.lit("_"),
        format_date_key(event_date()),
        F.lit("_"),
        tag,
    )


def session_day() -> Column:
    """Extract the business date key from the session id, which is unaffected by clock faults."""
    return F.regexp_extract("session_id", _SESSION_DAY_PATTERN, 1)
