"""Default aliases, labels and thresholds for the cleaning rules."""

# Null markers written by spreadsheet and DataFrame tools. Matched against the entire untrimmed value.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

UNKNOWN = "UNKNOWN"
UNTAGGED = "UNTAGGED"
UNALLOCATED = "UNALLOCATED"
PAID = "NONE"

# Manually entered placeholders for missing values, by raw column. Matched case-sensitively after trimming.
PLACEHOLDERS = {
    "account": ("N/A", "na", "NA"),
    "ts": ("N/A", "na"),
    "sku": (),
    "cost": ("N/A", "na"),
    "currency": ("N/A", "na", "NA"),
    "region": ("N/A", "na"),
    "tag_owner": ("N/A", "na", "NA"),
    "tag_env": ("N/A", "na", "NA"),
    "resource_id": ("N/A", "na", "NA"),
    "ticket_id": ("N/A", "na", "NA"),
    "incident_id": ("N/A", "na", "NA"),
    "price_version": ("N/A", "na"),
    "fx_rate": ("N/A", "na", "NA"),
    "pricing_type": ("N/A", "na"),
    "department": ("N/A", "na", "unknown", "UNKNOWN"),
    "project": ("N/A", "na", "unknown", "UNKNOWN"),
}

# Labels used to fill missing values, by column. Unlisted columns use null.
MISSING_LABELS = {
    "currency": UNKNOWN,
    "tag_owner": UNTAGGED,
    "tag_env": UNTAGGED,
    "price_version": UNKNOWN,
    "pricing_type": UNKNOWN,
    "department": UNALLOCATED,
    "project": UNALLOCATED,
}

# Built-in SKUs, recognized without a catalog table.
PRODUCTS = ("VM-STD-2", "VM-STD-4", "VM-STD-8", "VM-PREM-4", "VM-BASIC-2")

# Valid values for the middle segment of a resource ID.
RESOURCE_KINDS = ("VM", "DB", "FUNC", "K8S", "LB", "CDN", "ML", "GPU")

# Canonical values and their exact-match aliases.
UNIT_ALIASES_BY_SECONDS = {
    1: ("s", "sec", "second", "seconds"),
    60: ("min", "minute", "minutes"),
    3600: ("hr", "hrs", "hour", "hours"),
}
REGION_ALIASES = {
    "ap-south-1": ("AP_SOUTH_1", "AP SOUTH 1", "AP-SOUTH1", "ASIA PACIFIC (MUMBAI)"),
    "us-east-1": ("US_EAST_1", "US EAST 1", "USEAST1", "UNITED STATES EAST"),
    "eu-central-1": ("EU_CENTRAL_1", "EUCENTRAL1", "EU CENTRAL", "EU-CENTRAL1"),
    "ca-central-1": ("CA-CENTRAL", "CA_CENTRAL_1", "CANADA CENTRAL", "CA CENTRAL 1"),
    "ap-southeast-1": ("AP_SOUTHEAST_1", "AP-SE-1", "SINGAPORE"),
}
ENVIRONMENT_ALIASES = {
    "PROD": ("PROD", "PRODUCTION"),
    "DEV": ("DEV", "DEVELOPMENT"),
    "STAGING": ("STAGING", "STAGE"),
    "TEST": ("TEST", "TESTING", "QA"),
}
DEPARTMENT_ALIASES = {
    "ENGINEERING": ("ENGINEERING", "ENG"),
    "FINANCE": ("FINANCE", "FIN"),
    "DATA_SCIENCE": ("DATA_SCIENCE", "DS"),
    "OPS": ("OPS", "OPERATIONS"),
    "PRODUCT": ("PRODUCT", "PROD"),
}
PROJECT_ALIASES = {
    "PROJ-ALPHA": ("PROJ-ALPHA", "ALPHA"),
    "PROJ-BETA": ("PROJ-BETA", "BETA"),
    "PROJ-DELTA": ("PROJ-DELTA", "DELTA"),
}
TRUTHY_VALUES = ("YES", "Y", "TRUE", "1", "T")

# Canonical values and their substring-match keywords. The first matching entry takes precedence.
CURRENCY_KEYWORDS = {
    "USD": ("USD", "DOLLAR", "$"),
    "INR": ("INR", "₹", "RUPEE"),
    "EUR": ("EUR", "€"),
}
FREE_TIER_KEYWORDS = {
    "CREDIT": ("CREDIT",),
    "FREE_TIER": ("FREE", "TIER"),
}
PRICING_KEYWORDS = {
    "ON_DEMAND": ("ONDEM", "OD"),
    "RESERVED": ("RESERVE", "RI"),
    "SPOT": ("SPOT", "PREEMPTIBLE"),
}

# Allocation keys that the organization lists as valid but that have no built-in mapping.
UNMAPPED_ORG_KEYS = {
    "department": ("SECURITY", "ML", "DEVOPS"),
    "project": ("PROJ-GAMMA", "PROJ-EPSILON"),
}

BASE_CURRENCY = "INR"
CONVERTED_CURRENCIES = ("USD", "EUR", "GBP")

IDLE_THRESHOLD_SECONDS = 300
LARGE_SKEW_SECONDS = 60
ANOMALY_ZSCORE_THRESHOLD = 3.0

# Regex for each identifier's canonical format, matched against the entire value.
CANONICAL_PATTERNS = {
    "region": r"[a-z]+-[a-z]+-\d",
    "account": r"ACCT-\d+",
    "ticket_id": r"T-\d+",
    "incident_id": r"INC-\d+",
}
