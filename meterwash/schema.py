"""Column names and types of the raw export and of the clean table."""

from collections.abc import Mapping

# Unique position of a record in its export. Lower values come first.
ROW_ORDER = "row_order"

# Raw export columns, in file order.
TEXT_COLUMNS = (
    "usage_id",
    "account",
    "ts",
    "service",
    "sku",
    "usage",
    "unit",
    "cost",
    "currency",
    "region",
    "free_tier_flag",
    "tag_owner",
    "tag_env",
    "resource_id",
    "ticket_id",
    "ticket_text",
    "incident_id",
    "price_version",
    "fx_rate",
    "pricing_type",
    "department",
    "project",
    "sla_event",
    "log_skew_seconds",
    "purchase_type",
    "provider",
    "collector",
    "meter_count",
)

# No cleaning rule reads these columns, so an export may omit them.
OPTIONAL_COLUMNS = ("provider", "collector", "meter_count")

# Ingestion metadata columns added by the loader. Only late deliveries have a delivery_no.
LOADER_TYPES = {
    ROW_ORDER: "bigint",
    "received_at": "timestamp",
    "delivery_no": "bigint",
}

EXPORT_TYPES = {**LOADER_TYPES, **dict.fromkeys(TEXT_COLUMNS, "string")}

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"
RATE_TYPE = "decimal(18,4)"

# Schema of the clean table, in output column order.
CLEAN_TYPES = {
    "usage_id": "string",
    "account_clean": "string",
    "ts_utc_corrected": "timestamp",
    "service": "string",
    "sku_clean": "string",
    "usage_seconds": "bigint",
    "cost_clean": MONEY_TYPE,
    "cost_inr": MONEY_TYPE,
    "currency_clean": "string",
    "fx_rate_clean": RATE_TYPE,
    "region_clean": "string",
    "free_tier_clean": "string",
    "tag_owner_clean": "string",
    "tag_env_clean": "string",
    "resource_id_clean": "string",
    "resource_id_valid": "boolean",
    "ticket_id_clean": "string",
    "ticket_text_masked": "string",
    "incident_id_clean": "string",
    "price_version_clean": "string",
    "pricing_type_clean": "string",
    "department_clean": "string",
    "project_clean": "string",
    "sla_event_clean": "boolean",
    "log_skew_seconds_clean": "double",
    "purchase_type": "string",
    "anomaly_flag": "boolean",
    "duplicate_flag": "boolean",
    "cost_allocation_valid": "boolean",
    "is_idle_resource": "boolean",
}
CLEAN_COLUMNS = tuple(CLEAN_TYPES)

# Clean columns that can be computed from a single record.
ROW_LOCAL_COLUMNS = tuple(
    name for name in CLEAN_COLUMNS if name not in ("anomaly_flag", "duplicate_flag")
)

# Deduplication key. The timestamp comes first because Spark sorts on an eight-byte
# prefix of the first column, which distinguishes timestamps but not account IDs.
DUPLICATE_KEY = ("ts_utc", "account_clean", "sku_clean")

# Grouping key for usage statistics and anomaly detection.
USAGE_GROUP = ("account_clean", "sku_clean")


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string for Spark readers from a mapping of column names to types."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )
