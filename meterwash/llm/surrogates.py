"""Made-up values that stand in for real ones, as built-in expressions.

An entity is a ``kind`` and an ``identity``, its value without the accidents of spelling. Its
surrogate is drawn from a keyed SHA-256 of both, so the key is needed to tie one to the other.
"""

from functools import reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    get,
    isnull,
    left,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    repeat,
    reverse,
    right,
    sha2,
    size,
    split,
    str_to_map,
    struct,
    substr,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from meterwash.llm.frames import with_columns_evaluated_once
from meterwash.llm.pii_patterns import GIVEN_NAMES
from meterwash.sources.scratch import materialize

# Kinds whose characters may be set in groups, and what may stand between the groups.
_GROUPED_KINDS = ("iban", "card", "national_id", "phone")
_GROUPING = "[ .()-]"
# Endings that stay: a mail address's top-level domain, and what shows the gender of a Russian or Greek surname.
_PRESERVED_SUFFIXES = {
    "email": r"\.[^.]+$",
    "surname": "(?<=..)(?:(?:ов|ев|ёв|ин)а?|ск(?:ий|ая)|ο[ςυ]|ης?)$",
}
# Classes of characters, and the alphabets that replace them: digits, then the vowels and consonants of each script.
_ALPHABETS = (
    (r"\d", "0123456789"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрст"),
    ("[αεηιουωάέήίόύώ]", "αεηιου"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    ("[աեէըիոօ]", "աեիո"),
    (r"\p{IsArmenian}", "բգդզլկմնպռսվտր"),
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    (r"\p{L}", "bcdfghklmnprstvz"),
)
# After this many collisions an entity's format is taken to be exhausted, and its surrogate may grow longer.
_FORMAT_PRESERVING_ATTEMPTS = 4
_MAX_ATTEMPTS = 100


def normalize_identity(kind: Column, body: Column) -> Column:
    """What all spellings of an entity share. Case counts only in secrets."""
    return when(kind == "secret", body).otherwise(
        F.lower(_strip_group_separators(kind, body))
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Give each distinct ``kind`` and ``identity`` of a stored table a ``surrogate`` that no other has.

    Given names are passed round within their script and gender. Every other entity proposes a value,
    and tries again if that is a real one, is taken, or is claimed by an entity that sorts before it.
    """
    is_given = col("kind") == "given_name"
    settled = [
        entities.filter(is_given).withColumn(
            "surrogate", _build_given_name_rotation(key)[col("identity")]
        )
    ]
    pending = entities.filter(~is_given)
    for attempt in range(_MAX_ATTEMPTS):
        assigned = reduce(DataFrame.unionByName, settled)
        if pending.isEmpty():
            return assigned
        taken = assigned.select("surrogate").union(entities.select("identity"))
        claims = _generate_candidates(pending, key, attempt).unionByName(
            taken, allowMissingColumns=True
        )
        contests = claims.groupBy("surrogate").agg(
            F.min("entity").alias("winner"), bool_or(isnull("entity")).alias("is_taken")
        )
        settled.append(
            materialize(
                contests.filter(~col("is_taken")).select("winner.*", "surrogate")
            )
        )
        pending = materialize(pending.join(settled[-1], ["kind", "identity"], "anti"))
    raise RuntimeError(
        "The corpus uses so many of the possible values that no distinct surrogates are left"
    )


def format_like_mention(kind: Column, body: Column, surrogate_chars: Column) -> Column:
    """A surrogate, given as an array of characters, with the grouping and the capitals of one mention."""

    def char_at(original: Column, place: Column) -> Column:
        grouped = kind.isin(*_GROUPED_KINDS)
        new = get(
            surrogate_chars,
            when(
                grouped, length(_strip_group_separators(kind, left(body, place)))
            ).otherwise(place),
        )
        is_capital = original != F.lower(original)
        return (
            when(grouped & original.rlike(_GROUPING), original)
            .when(is_capital, upper(new))
            .otherwise(new)
        )

    surplus = F.slice(
        surrogate_chars,
        length(_strip_group_separators(kind, body)) + 1,
        size(surrogate_chars),
    )
    return array_join(concat(transform(split(body, ""), char_at), surplus), "")


def _strip_group_separators(kind: Column, body: Column) -> Column:
    return when(
        kind.isin(*_GROUPED_KINDS), regexp_replace(body, _GROUPING, "")
    ).otherwise(body)


def _build_given_name_rotation(key: str) -> Column:
    """A map from each given name to the next of its script and gender, in a circle that the key orders."""
    real, made_up = [], []
    for names in GIVEN_NAMES.values():
        circle = sorted(
            names.lower().split(),
            key=lambda name: sha256(f"{key}\n{name}".encode()).digest(),
        )
        real += circle
        made_up += circle[1:] + circle[:1]
    return str_to_map(lit(",".join(map(":".join, zip(real, made_up)))))


def _generate_candidates(entities: DataFrame, key: str, attempt: int) -> DataFrame:
    """Each ``entity`` with the ``surrogate`` that it tries in this attempt."""
    kind, identity, seed, ending, drawn = (
        col(name) for name in ("kind", "identity", "seed", "ending", "drawn")
    )
    extra = max(0, attempt + 1 - _FORMAT_PRESERVING_ATTEMPTS)
    endings = (
        when(kind == name, regexp_extract(identity, pattern, 0))
        for name, pattern in _PRESERVED_SUFFIXES.items()
    )
    inner_hash = sha2(concat_ws("\n", lit(key), lit(attempt), kind, identity), 256)
    rows = with_columns_evaluated_once(
        entities,
        seed=sha2(concat(lit(key), inner_hash), 256),
        ending=coalesce(*endings, lit("")),
        is_hex=kind.isin("secret", "ipv6") & identity.rlike(r"^[\p{XDigit}:-]+$"),
    )
    stem = left(identity, length(identity) - length(ending))
    template = concat(stem, left(repeat(right(stem, lit(2)), extra), lit(extra)))
    chars = transform(
        split(template, ""),
        lambda char, place: _surrogate_char(char, xxhash64(seed, place)),
    )
    rows = with_columns_evaluated_once(
        rows, drawn=concat(array_join(chars, ""), ending)
    )
    surrogate = (
        when(kind == "ipv4", _surrogate_ipv4(identity, seed, any_width=extra > 0))
        .when(
            kind == "card",
            _with_luhn_digit(concat(left(identity, lit(1)), substr(drawn, lit(3)))),
        )
        .when(
            kind == "iban", _build_iban(left(identity, lit(2)), substr(drawn, lit(5)))
        )
        .otherwise(drawn)
    )
    return rows.select(
        surrogate.alias("surrogate"), struct("kind", "identity").alias("entity")
    )


def _surrogate_char(char: Column, draw: Column) -> Column:
    """A character of the same class, script and case. Punctuation stays."""

    def pick(alphabet: str) -> Column:
        return substr(
            lit(alphabet), pmod(draw, lit(len(alphabet))).cast("int") + 1, lit(1)
        )

    lower = F.lower(char)
    new = when(col("is_hex") & lower.rlike("[a-f]"), pick("abcdef"))
    for pattern, alphabet in _ALPHABETS:
        new = new.when(lower.rlike(pattern), pick(alphabet))
    new = new.otherwise(char)
    return when(char == lower, new).otherwise(upper(new))


def _surrogate_ipv4(address: Column, seed: Column, any_width: bool) -> Column:
    """An address whose numbers are in range and, unless ``any_width``, have as many digits as the original's."""

    def octet(original: Column, place: Column) -> Column:
        low, high = (
            get(lit(bounds), length(original) - 1)
            for bounds in ([1, 10, 100], [9, 99, 254])
        )
        low, high = (lit(1), lit(254)) if any_width else (low, high)
        return (low + pmod(xxhash64(seed, place), high - low + 1)).cast("string")

    return array_join(transform(split(address, r"\."), octet), ".")


def _with_luhn_digit(digits: Column) -> Column:
    def weighted(digit: Column, place: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(place % 2 == 0, doubled).otherwise(digit).cast("int")

    total = aggregate(
        transform(split(reverse(digits), ""), weighted), lit(0), lambda a, b: a + b
    )
    return concat(digits, pmod(-total, lit(10)).cast("string"))


def _build_iban(country: Column, account: Column) -> Column:
    """An account number with its country and the check digits of ISO 13616."""

    def append(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), append
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)
