"""Compare the URL rule index with brute-force rule matching. All URLs and rules are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
import pytest

from meterwash.llm import queries, queries_sql, url_filter
from meterwash.llm.url_filter import (
    ALLOW,
    BLOCK,
    RuleIndex,
    classify_urls,
    parse_pattern_rule,
    parse_site_rule,
)
from tests.llm.support import documents
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    physical_plan,
    collect_tuples,
)

# Maps each URL to its expected (host, path, site rule, verdict, pattern).
CASES = {
    "https://WWW.Example.com/en/a?b#c": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        ALLOW,
        None,
    ),
    "http://m.example.com/en/": (
        "m.example.com",
        "/en/",
        "example.com/en/",
        BLOCK,
        None,
    ),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW, None),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW, None),
    "http://example.com?x=/en/": ("example.com", "", None, ALLOW, None),
    "http://a.net:80/es/": ("a.net:80", "/es/", None, ALLOW, None),
    "://net/fr/\n": ("net", "/fr/\n", "net/fr/", BLOCK, None),
    "http://É.org/r/http://a.net/es/": (
        "É.org",
        "/r/http://a.net/es/",
        None,
        ALLOW,
        None,
    ),
    "http://casino.example.com/": ("casino.example.com", "/", "com/", ALLOW, None),
    "http://example.org/?q=CASINO": ("example.org", "/", None, BLOCK, "^casino^"),
    "http://m.ads-x.example.org/": ("m.ads-x.example.org", "/", None, BLOCK, "||ads^"),
    "http://roads.example.org/alphabets/.ads": (
        "roads.example.org",
        "/alphabets/.ads",
        None,
        ALLOW,
        None,
    ),
    f"http://{'a.' * 50_000}org/x.exe": (
        "a." * 50_000 + "org",
        "/x.exe",
        None,
        BLOCK,
        ".exe|",
    ),
    **dict.fromkeys(["example.com/en/", "", None], ("", "", None, ALLOW, None)),
}


def reference_pattern_matches(pattern: str, address: str) -> bool:
    wildcards = {"*": ".*", "^": "(?:[^a-z0-9]|^|$)"}
    body = "".join(
        wildcards.get(char, re.escape(char))
        for char in pattern.removeprefix("||").removesuffix("|")
    )
    prefix, suffix = r"^([^/?#]*\.)?" * pattern.startswith(
        "||"
    ), "$" * pattern.endswith("|")
    return bool(re.search(prefix + body + suffix, address, re.IGNORECASE))


def test_index_finds_every_matching_rule():
    rng = random.Random(17)

    def random_string(extra_pieces: list[str], max_pieces: int) -> str:
        return "".join(
            rng.choices(
                ["a", "B", "ab", ".", "/", "-", *extra_pieces],
                k=rng.randint(1, max_pieces),
            )
        )

    patterns = [
        rng.choice(["", "||"])
        + random_string(["*", "^"], 6)
        + rng.choice(["", "", "|"])
        for _ in range(300)
    ]
    index = RuleIndex(
        [(i, parse_pattern_rule(BLOCK, pattern)) for i, pattern in enumerate(patterns)],
        {},
    )
    for address in (random_string(["?"], 12) for _ in range(300)):
        matched = [
            i for i, rule in index.candidates(address) if rule.compiled.search(address)
        ]
        assert matched == [
            i
            for i, pattern in enumerate(patterns)
            if reference_pattern_matches(pattern, address)
        ]


def test_candidate_rules_are_looked_up_by_rare_tokens():
    rules = list(
        enumerate(parse_site_rule(BLOCK, f"site{i}.example.com/") for i in range(5000))
    )
    index = RuleIndex(rules, {"example": 900, "com": 1000, "site7": 3})
    assert index.candidates("www.site7.example.com/page") == [rules[7]]


@pytest.mark.parametrize(
    "index_chars", [url_filter.MAX_INDEX_CHARS, 400], ids=["one index", "several"]
)
def test_classifies_edge_case_urls(spark, tmp_path, monkeypatch, index_chars):
    monkeypatch.setattr(url_filter, "MAX_INDEX_CHARS", index_chars)
    pages = [*enumerate(CASES), *[(None, "://net/fr/\n")] * 2]
    documents(spark, pages, ("page_id", "url")).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected = [(page_id, *CASES[url]) for page_id, url in pages]
    assert_same_rows(
        collect_tuples(queries.url_verdicts(spark, str(tmp_path))), expected
    )

    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW pages AS FROM '{tmp_path}/pages.parquet/*.parquet'"
    )
    assert_same_rows(connection.sql(queries_sql.URL_VERDICTS).fetchall(), expected)


def test_handles_ties_column_name_collisions_and_empty_inputs(spark):
    pages_df = documents(spark, [(1, "http://a.org/")], ("page_id", "url"))
    tied_df = classify_urls(
        pages_df, [parse_site_rule(ALLOW, "org/"), parse_site_rule(BLOCK, "org/")]
    )
    assert collect_tuples(tied_df.select("host", "verdict", "best")) == [
        ("a.org", BLOCK, "theirs")
    ]
    assert collect_tuples(
        classify_urls(pages_df, [], default=BLOCK).select("verdict")
    ) == [(BLOCK,)]
    assert classify_urls(pages_df.limit(0), [parse_site_rule(ALLOW, "org/")]).isEmpty()


def test_url_verdicts_match_sql_on_sample_data_without_shuffle(spark, medium_dir):
    verdicts_df = queries.url_verdicts(spark, medium_dir)
    assert not re.search("Exchange|html", physical_plan(verdicts_df))
    assert_same_rows(
        collect_tuples(verdicts_df),
        collect_tuples(
            pa.table(connect_duckdb(medium_dir).sql(queries_sql.URL_VERDICTS))
        ),
    )
