"""Rule-based URL allowlist and blocklist filtering, with a per-URL cost that does not grow with the rule count.

An inverted index keys each rule by its literal token with the lowest frequency in the corpus's URLs.
A URL's tokens are used to look up candidate rules, and only those rules' regexes are evaluated.

Rules match against a URL's *address*: everything after the first ``://``, with the host lowercased.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    concat,
    explode,
    lit,
    pandas_udf,
    regexp_extract,
    when,
)

from meterwash.llm.frames import ascii_lower, pack_row, unpack_row, split_words
from meterwash.llm.workers import ship_package
from meterwash.operators.joins import semi_join_null_safe

ALLOW, BLOCK = "allow", "block"

# Maximum total regex length per index. Larger rule sets are split into several indexes, applied in turn.
MAX_INDEX_CHARS = 32 << 20

_TOKEN = re.compile("[a-z0-9]+")
_HOST_OR_SUBDOMAIN = r"\A(?:[^/?#]*\.)?"
_TOKEN_BOUNDARY = r"(?:\A|[^a-z0-9]|\Z)"
_URL_PARTS = r"(?s)://([^/?#]*)(([^?#]*).*)"
_MATCH_SCHEMA = "precedence bigint, name string, is_site boolean, verdict string"


@dataclass(frozen=True)
class UrlRule:
    """Assigns ``verdict`` to addresses that match ``regex``. Every matching address contains all ``tokens``."""

    name: str
    verdict: str
    regex: str
    tokens: tuple[str, ...]
    is_site: bool

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @cached_property
    def compiled(self) -> re.Pattern:
        """The regex, compiled lazily the first time the rule is evaluated against a URL."""
        return re.compile(self.regex, re.ASCII | re.DOTALL)


def parse_site_rule(verdict: str, site: str) -> UrlRule:
    """A rule like ``example.com/en/``, for that host and its subdomains wherever the path starts so."""
    host, slash, path = site.partition("/")
    host = _ascii_lower(host)
    regex = f"{_HOST_OR_SUBDOMAIN}{re.escape(host)}(?![^/?#]){re.escape(slash + path)}"
    return UrlRule(
        host + slash + path,
        verdict,
        regex,
        _extract_required_tokens(f"{host}/{path}*"),
        is_site=True,
    )


def parse_pattern_rule(verdict: str, pattern: str) -> UrlRule:
    """Parse a case-insensitive pattern that can match anywhere in the address.

    ``*`` matches any text. ``^`` matches one non-alphanumeric character, or the start or end of the address.
    A leading ``||`` anchors the pattern to the start of a host label, and a trailing ``|`` to the end of the address.
    """
    host_anchored = pattern.startswith("||")
    end_anchored = pattern.endswith("|")
    body = pattern.removeprefix("||").removesuffix("|")
    parts = [
        _TOKEN_BOUNDARY.join(map(re.escape, part.split("^")))
        for part in body.split("*")
    ]
    parts[0] = (r"(?:[^/?#]*?\.)??" if host_anchored else ".*?") + parts[0]
    parts[-1] += r"\Z" if end_anchored else ""
    # The leftmost match of each part is sufficient, so use atomic groups to keep matching linear-time.
    regex = r"(?i)\A(?>" + ")(?>.*?".join(parts) + ")"
    glob_pattern = ("" if host_anchored else "*") + body + ("" if end_anchored else "*")
    return UrlRule(
        pattern, verdict, regex, _extract_required_tokens(glob_pattern), is_site=False
    )


class RuleIndex:
    """Inverted index of ``(precedence, rule)`` pairs keyed by each rule's rarest token. The lowest precedence wins."""

    def __init__(
        self, rules: Sequence[tuple[int, UrlRule]], token_freqs: Mapping[str, int]
    ):
        buckets = defaultdict(list)
        for precedence, rule in rules:
            # Break frequency ties by choosing the token with the fewest rules so far, to keep buckets small.
            rarest = min(
                rule.tokens,
                key=lambda token: (
                    token_freqs.get(token, 0),
                    len(buckets.get(token, ())),
                ),
                default="",
            )
            buckets[rarest].append((precedence, rule))
        self._filed = dict(buckets)

    def candidates(self, address: str) -> list[tuple[int, UrlRule]]:
        """Return candidate rules in precedence order. Rules with no tokens are candidates for any non-empty address."""
        tokens = {"", *_TOKEN.findall(_ascii_lower(address))} if address else ()
        return sorted(entry for token in tokens for entry in self._filed.get(token, ()))

    def best(self, address: str) -> tuple[int, UrlRule] | None:
        """Return the first candidate that matches the address, or ``None``."""
        return next(
            (
                entry
                for entry in self.candidates(address)
                if entry[1].compiled.search(address)
            ),
            None,
        )


def classify_urls(
    pages_df: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path`` and ``verdict``, and the site ``rule`` or ``pattern`` that matched.

    Site rules take precedence over patterns, then longer rules over shorter ones, then block over allow.
    Unmatched URLs get the ``default`` verdict, as do URLs that are null or lack ``://``, whose host and path
    are empty. Rows are classified independently and never shuffled, so duplicates are safe.
    """
    spark = pages_df.sparkSession
    ship_package(spark)
    token_freqs = _token_frequencies(pages_df, rules)
    url = coalesce(col("url"), lit(""))
    host, after_host, path = (
        regexp_extract(url, _URL_PARTS, group) for group in (1, 2, 3)
    )
    host = ascii_lower(host)

    def make_match_udf(partition: Sequence[tuple[int, UrlRule]]):
        broadcast_index = spark.sparkContext.broadcast(
            RuleIndex(partition, token_freqs)
        )
        no_match = (len(rules), None, False, default)

        @pandas_udf(_MATCH_SCHEMA)
        def match(addresses: pd.Series) -> pd.DataFrame:
            hits = map(broadcast_index.value.best, addresses)
            rows = [
                (
                    (hit[0], hit[1].name, hit[1].is_site, hit[1].verdict)
                    if hit
                    else no_match
                )
                for hit in hits
            ]
            return pd.DataFrame(
                rows, columns=["precedence", "name", "is_site", "verdict"]
            )

        return match

    matches = array(
        *(
            make_match_udf(partition)(concat(host, after_host))
            for partition in _partition_rules(rules)
        )
    )
    classified_df = pack_row(
        pages_df,
        host.alias("host"),
        path.alias("path"),
        array_min(matches).alias("best"),
    )
    return unpack_row(
        classified_df,
        host=col("host"),
        path=col("path"),
        rule=when(col("best.is_site"), col("best.name")),
        verdict=col("best.verdict"),
        pattern=when(~col("best.is_site"), col("best.name")),
    )


def _token_frequencies(pages_df: DataFrame, rules: Sequence[UrlRule]) -> dict[str, int]:
    """Count the URLs that contain each rule token."""
    tokens = pa.array(
        sorted({token for rule in rules for token in rule.tokens}), pa.string()
    )
    rule_tokens_df = pages_df.sparkSession.createDataFrame(pa.table({"token": tokens}))
    url_token = explode(
        array_distinct(split_words(ascii_lower(col("url")), "[^a-z0-9]+"))
    )
    return dict(
        semi_join_null_safe(
            pages_df.select(url_token.alias("token")), rule_tokens_df, ["token"]
        )
        .groupBy("token")
        .count()
        .collect()
    )


def _partition_rules(rules: Sequence[UrlRule]) -> list[list[tuple[int, UrlRule]]]:
    """Assign each rule a precedence and split the rules into partitions that each fit in one index."""
    ranked = sorted(
        rules,
        key=lambda rule: (
            not rule.is_site,
            -len(rule.name),
            rule.verdict != BLOCK,
            rule.name,
        ),
    )
    partitions, n_chars = [[]], 0
    for precedence, rule in enumerate(ranked):
        if partitions[-1] and n_chars + len(rule.regex) > MAX_INDEX_CHARS:
            partitions.append([])
            n_chars = 0
        partitions[-1].append((precedence, rule))
        n_chars += len(rule.regex)
    return partitions


def _extract_required_tokens(glob_pattern: str) -> tuple[str, ...]:
    """Return the tokens not adjacent to a ``*``, which must appear as whole tokens in any matching address."""
    return tuple(
        token
        for token in re.findall("[a-z0-9*]+", _ascii_lower(glob_pattern))
        if "*" not in token
    )


def _ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only."""
    return text.encode().lower().decode()
