"""Row-level cleaning rules, which depend only on the record itself.

:data:`RULES` maps each derived column to the function that computes it and to its input columns.
:func:`standardize` adds the requested columns. It keeps every row, does not shuffle,
and also works on streams. To override a rule, pass a copy of the mapping with that entry replaced::

    rules = {**RULES, "ts_epoch": RULES["ts_epoch"].using(carry_day=True)}
"""

from collections.abc import Callable, Iterable, Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, greatest, inline, struct

from meterwash.functions import (
    amounts,
    identifiers,
    labels,
    numbers,
    pii,
    text,
    timestamps,
)
from meterwash.functions.vocabulary import (
    DEPARTMENT_ALIASES,
    MISSING_LABELS,
    PLACEHOLDERS,
    PROJECT_ALIASES,
)
from meterwash.schema import ROW_LOCAL_COLUMNS
from meterwash.session import cached_per_context


class Rule:
    """A column function together with its input columns and options."""

    def __init__(
        self, function: Callable[..., Column], *input_cols: str, **options: object
    ):
        self.function = function
        self.reads = input_cols
        self.options = options

    def using(self, **options: object) -> "Rule":
        """Return a copy of this rule with the given options overridden."""
        return Rule(self.function, *self.reads, **{**self.options, **options})

    @property
    @cached_per_context
    def column(self) -> Column:
        """The rule's column expression.

        Spark generates one Java method for a whole projection, and the JVM does not JIT-compile methods
        over 8 KB, which makes cleaning several times slower. ``greatest(x, x)`` triggers subexpression
        elimination, so the expression is evaluated once, in a separate method.
        """
        expression = self.function(*map(col, self.reads), **self.options)
        return greatest(expression, expression)


Rules = Mapping[str, Rule]

# Values that a rule uses several times are intermediate columns, so that Spark computes them only once.
RULES: Rules = MappingProxyType(
    {
        # Identifiers
        "account_clean": Rule(identifiers.account_id, "account"),
        "ticket_id_clean": Rule(identifiers.ticket_id, "ticket_id"),
        "incident_id_clean": Rule(identifiers.incident_id, "incident_id"),
        "price_version_clean": Rule(identifiers.price_version, "price_version"),
        "sku_key": Rule(identifiers.sku_key, "sku"),
        "sku_clean": Rule(identifiers.sku, "sku_key"),
        "resource_key": Rule(identifiers.resource_key, "resource_id"),
        "resource_id_clean": Rule(identifiers.resource_id, "resource_key"),
        "resource_id_valid": Rule(identifiers.resource_id_valid, "resource_id_clean"),
        # Timestamps
        "ts_text": Rule(text.present, "ts"),
        "ts_fields": Rule(timestamps.time_fields, "ts_text"),
        "ts_epoch": Rule(timestamps.epoch_seconds, "ts_fields"),
        "ts_utc": Rule(timestamps.instant, "ts_epoch"),
        "ts_parse_failed": Rule(timestamps.parse_failed, "ts", "ts_utc"),
        "log_skew_text": Rule(text.present, "log_skew_seconds"),
        "log_skew_seconds_clean": Rule(numbers.finite_double, "log_skew_text"),
        "large_skew": Rule(timestamps.is_large_skew, "log_skew_seconds_clean"),
        "ts_utc_corrected": Rule(
            timestamps.without_skew, "ts_utc", "log_skew_seconds_clean"
        ),
        # Usage
        "usage_text": Rule(amounts.usage_text, "usage"),
        "usage_number": Rule(numbers.plain_number, "usage_text"),
        "unit_key": Rule(amounts.unit_key, "unit"),
        "unit_seconds": Rule(amounts.unit_seconds, "unit_key"),
        "usage_seconds": Rule(
            numbers.truncated_product, "usage_number", "unit_seconds"
        ),
        "is_idle_resource": Rule(amounts.is_idle, "usage_seconds"),
        # Cost and currency
        "cost_digits": Rule(amounts.cost_digits, "cost"),
        "cost_number": Rule(amounts.cost_number, "cost_digits"),
        "cost_clean": Rule(amounts.cost, "cost_number"),
        "currency_key": Rule(
            labels.upper_key, "currency", placeholders=PLACEHOLDERS["currency"]
        ),
        "currency_clean": Rule(amounts.currency, "currency_key"),
        "fx_rate_text": Rule(text.present, "fx_rate"),
        "fx_rate_number": Rule(numbers.plain_number, "fx_rate_text"),
        "fx_rate_clean": Rule(amounts.fx_rate, "fx_rate_number"),
        "cost_inr": Rule(
            amounts.cost_in_rupees, "cost_clean", "currency_clean", "fx_rate_clean"
        ),
        # Labels
        "region_key": Rule(labels.region_key, "region"),
        "region_clean": Rule(labels.region, "region_key"),
        "free_tier_key": Rule(labels.joined_key, "free_tier_flag"),
        "free_tier_clean": Rule(labels.free_tier, "free_tier_key"),
        "pricing_type_key": Rule(labels.joined_key, "pricing_type"),
        "pricing_type_clean": Rule(labels.pricing_type, "pricing_type_key"),
        "tag_owner_clean": Rule(labels.owner_tag, "tag_owner"),
        "tag_env_key": Rule(
            labels.upper_key, "tag_env", placeholders=PLACEHOLDERS["tag_env"]
        ),
        "tag_env_clean": Rule(labels.environment_tag, "tag_env_key"),
        "sla_event_clean": Rule(labels.is_yes, "sla_event"),
        # Cost allocation
        "department_key": Rule(labels.department_key, "department"),
        "department_clean": Rule(
            labels.allocation, "department_key", spellings=DEPARTMENT_ALIASES
        ),
        "project_key": Rule(labels.project_key, "project"),
        "project_clean": Rule(
            labels.allocation, "project_key", spellings=PROJECT_ALIASES
        ),
        "cost_allocation_valid": Rule(
            labels.is_allocated, "department_clean", "project_clean"
        ),
        # Free text
        "ticket_text_masked": Rule(pii.mask, "ticket_text"),
    }
)

_NULL_RULES = {
    name: Rule(
        text.present, name, placeholders=placeholders, label=MISSING_LABELS.get(name)
    )
    for name, placeholders in PLACEHOLDERS.items()
}


def standardize(
    records: DataFrame, columns: Iterable[str] = ROW_LOCAL_COLUMNS, rules: Rules = RULES
) -> DataFrame:
    """Add the requested columns alongside the raw ones. All of them are computed, so request only those you use.

    Columns already present in ``records`` are left unchanged. This is how values from lookup
    tables (see :mod:`meterwash.operators.lookups`) override the built-in rules.

    The new columns are emitted by a single-row generator to block predicate pushdown. Otherwise Spark
    would push a later filter on them below the rules and inline each rule once per reference: thousands
    of copies for a parsed timestamp. Filters on raw columns are still pushed down to the scan.
    """
    new_cols = _get_missing_columns(records, columns)
    if not new_cols:
        return records
    return derive_columns(records, new_cols, rules).select(
        *map(_quote_identifier, records.columns), inline(array(struct(*new_cols)))
    )


def derive_columns(
    records: DataFrame, columns: Iterable[str], rules: Rules = RULES
) -> DataFrame:
    """Add the requested columns and every intermediate column they depend on."""
    missing_cols = _get_missing_columns(records, columns)
    if not missing_cols:
        return records
    if unknown_cols := [name for name in missing_cols if name not in rules]:
        raise ValueError(
            f"The records lack the columns {unknown_cols}, and no rule computes them"
        )
    inputs_df = derive_columns(
        records,
        [source for name in missing_cols for source in rules[name].reads],
        rules,
    )
    return inputs_df.withColumns(
        {
            name: rules[name].column
            for name in _get_missing_columns(inputs_df, missing_cols)
        }
    )


def resolve_lineage(columns: Iterable[str], rules: Rules = RULES) -> list[str]:
    """Return the given columns and all their transitive dependencies."""
    lineages = (
        [name, *resolve_lineage(rules[name].reads, rules)] if name in rules else [name]
        for name in columns
    )
    return list(dict.fromkeys(name for lineage in lineages for name in lineage))


def get_raw_input_columns(columns: Iterable[str], rules: Rules = RULES) -> list[str]:
    """Return the raw columns that the given columns are derived from."""
    return [name for name in resolve_lineage(columns, rules) if name not in rules]


def normalize_nulls(records: DataFrame) -> DataFrame:
    """Trim the rules' input columns and replace placeholders with null or the column's missing-value label."""
    return records.withColumns(
        {
            name: rule.column
            for name, rule in _NULL_RULES.items()
            if name in records.columns
        }
    )


def coerce_numeric(records: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert text columns to doubles. Values that are not finite numbers become null."""
    columns = list(columns)
    trimmed_df = records.withColumns(
        {name: text.present(col(name)) for name in columns}
    )
    return trimmed_df.withColumns(
        {name: numbers.finite_double(col(name)) for name in columns}
    )


def _get_missing_columns(records: DataFrame, columns: Iterable[str]) -> list[str]:
    existing_cols = set(records.columns)
    return [name for name in dict.fromkeys(columns) if name not in existing_cols]


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
