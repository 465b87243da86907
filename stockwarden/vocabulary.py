"""Categorical values used in the source feeds and their associated planning parameters."""

# Event types.
SALE = "customer_fulfillment"
RETURN = "rto_return"
DELIVERY = "inbound_transfer"
LATERAL = "lateral_transfer"
SNAPSHOT = "snapshot"

# Node types, ordered from leaf to root in the network hierarchy.
STORE = "darkstore"
REGIONAL_HUB = "regional_hub"
MOTHER_HUB = "mother_hub"
NODE_TYPES = (STORE, REGIONAL_HUB, MOTHER_HUB)

# Composite key of a shelf: one product at one node.
SHELF_KEYS = ("node_id", "product_id")

# Allowed values for categorical columns in the dimension tables.
TIERS = ("metropolitan", "tier_1", "tier_2")
ZONE_TYPES = (
    "residential",
    "commercial",
    "it_park_adjacent",
    "transit_hub",
    "warehouse",
)
CATEGORIES = (
    "dairy",
    "beverages",
    "staples",
    "snacks",
    "personal_care",
    "household",
    "frozen",
)
UNITS_OF_MEASURE = ("units", "kg", "litre")
STORAGE_ZONES = ("cold", "dry", "beverage")
EDI_FORMATS = ("API", "SFTP_CSV", "SFTP_XML", "email_manual")
FIRMWARE_VERSIONS = ("v1.1.0", "v1.2.3", "v2.0.1", "v2.1.4")
CALENDAR_SCOPES = ("national", *TIERS)

# Fallback time zone for nodes that do not specify one.
DEFAULT_TIMEZONE = "Asia/Kolkata"

# Categories that are not kept in dry storage.
STORAGE_ZONE_BY_CATEGORY = {"dairy": "cold", "frozen": "cold", "beverages": "beverage"}

# Typical failure mode for each scanner zone.
AFFINITY_BY_SCANNER_ZONE = {
    "inbound": "utc_drift",
    "outbound": "duplicate_echo",
    "returns": "null_rto_reason",
    "stock_count": "batch_heartbeat",
}

# The scanner zone in which each type of event is normally recorded.
SCANNER_ZONE_BY_EVENT_TYPE = {
    SALE: "outbound",
    RETURN: "returns",
    DELIVERY: "inbound",
    LATERAL: "outbound",
    SNAPSHOT: "stock_count",
}

# Session ID suffix. Snapshots use SNAP and their time of day instead.
SESSION_TAG_BY_EVENT_TYPE = {
    SALE: "FUL",
    RETURN: "RTO",
    DELIVERY: "TRF",
    LATERAL: "LAT",
}

# Daily stock count schedule for each node type.
STOCK_COUNT_TIMES = {
    STORE: ("06:00", "13:00", "18:00", "23:30"),
    REGIONAL_HUB: ("05:00", "22:00"),
    MOTHER_HUB: ("04:00", "20:00"),
}

# Daily sales of one product as a fraction of the store's capacity.
TURNOVER_BY_CATEGORY = {
    "dairy": 0.007,
    "beverages": 0.005,
    "staples": 0.003,
    "snacks": 0.004,
    "personal_care": 0.002,
    "household": 0.002,
    "frozen": 0.003,
}
DEFAULT_TURNOVER = 0.003

# Demand relative to a metropolitan store of the same size.
DEMAND_SCALE_BY_TIER = {"metropolitan": 1.0, "tier_1": 0.65, "tier_2": 0.35}
DEFAULT_DEMAND_SCALE = 0.5

# Expected returns per sale.
PLANNED_RETURN_RATE = {
    "dairy": 0.08,
    "beverages": 0.03,
    "staples": 0.02,
    "snacks": 0.02,
    "personal_care": 0.04,
    "household": 0.03,
    "frozen": 0.06,
}
