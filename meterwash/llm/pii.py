"""Pseudonymize PII with realistic surrogates, using only built-in Spark operators.

Documents without PII pass through unchanged. Only documents with PII are materialized and shuffled,
and each distinct entity gets one surrogate regardless of how often it is mentioned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)

from meterwash.llm.frames import pack_row, with_columns_evaluated_once, unpack_row
from meterwash.llm.pii_patterns import (
    ANY_ENTITY_PATTERN,
    ENTITY_KINDS,
    NAME_PATTERN,
    WORD_END,
    WORD_START,
)
from meterwash.llm.surrogates import (
    assign_surrogates,
    normalize_identity,
    format_like_mention,
)
from meterwash.operators.joins import join_skew_aware
from meterwash.sources.scratch import materialize

SURROGATE_KEY_CONF = "spark.meterwash.surrogates.secret"

_REPLACED_TYPE = "array<struct<kind: string, surrogate: string>>"


def pseudonymize_pii(
    docs: DataFrame, key: str | None = None, itemize: bool = False
) -> DataFrame:
    """Replace PII in ``text`` with surrogates. ``itemize`` adds ``replaced``, an array of ``kind`` and ``surrogate``.

    Detects email and IP addresses; phone, card, bank account and national ID numbers; passwords, access
    tokens and private keys; and names in Latin, Cyrillic, Greek or Armenian script. A name is detected if
    at least one mention has a title or a known given name, and is then replaced throughout that document.
    Pattern matching misses some PII, so this does not guarantee anonymity.

    - Surrogates preserve kind, script, gender, capitalization and grouping, and have valid check digits.
    - All mentions of an entity in the corpus get the same surrogate, regardless of formatting.
    - Distinct entities get distinct surrogates, and only given names map to values present in the corpus.

    ``key`` defaults to the ``spark.meterwash.surrogates.secret`` setting, falling back to a digest of all
    detected entities, which is deterministic but corpus-specific. The key is visible in query plans.

    Null and empty texts are unchanged. Each input row yields one output row, even with duplicate IDs.
    """
    packed_df = pack_row(docs)
    text = col("row.text")
    has_entity = coalesce(text.rlike(ANY_ENTITY_PATTERN), lit(False))
    clean_df = packed_df.filter(~has_entity).select(
        "row", text, array().cast(_REPLACED_TYPE).alias("replaced")
    )

    matches = regexp_extract_all(text, lit(ANY_ENTITY_PATTERN), 0)
    names = array_distinct(
        F.filter(matches, lambda mention: mention.rlike(rf"\A{NAME_PATTERN}\z"))
    )
    pii_df = with_columns_evaluated_once(packed_df.filter(has_entity), names=names)
    pii_df = materialize(pii_df.withColumn("serial", monotonically_increasing_id()))
    pattern = _entity_pattern_with_names(col("names"))
    mentions = pii_df.select(
        "serial",
        posexplode(regexp_extract_all(text, pattern, 0)).alias("place", "mention"),
    )
    mentions = materialize(mentions)

    mapping_df = _build_mention_mapping(
        mentions, key or docs.sparkSession.conf.get(SURROGATE_KEY_CONF, None)
    )
    sorted_replacements = sort_array(
        collect_list(struct("place", struct("kind", "surrogate").alias("replaced")))
    )
    replacements = join_skew_aware(
        mentions, mapping_df, ["mention"], "inner", mapping_df
    )
    replacements = replacements.groupBy("serial").agg(
        sorted_replacements["replaced"].alias("replaced")
    )
    segments = zip_with(
        split(text, pattern),
        "replaced.surrogate",
        lambda segment, surrogate: concat_ws("", segment, surrogate),
    )
    rewritten_df = pii_df.join(replacements, "serial").select(
        "row", array_join(segments, "").alias("text"), "replaced"
    )
    output_columns = ("text", "replaced") if itemize else ("text",)
    return unpack_row(
        clean_df.union(rewritten_df), **{name: col(name) for name in output_columns}
    )


def _entity_pattern_with_names(names: Column) -> Column:
    """Build a regex matching any entity or any name detected in the document. Names never need escaping."""
    prefix = lit(rf"{ANY_ENTITY_PATTERN}|(?=\p{{Lu}}){WORD_START}(?:")
    suffix = lit(f"){WORD_END}")
    names_longer_first = array_join(sort_array(names, asc=False), "|")
    return when(size(names) > 0, concat(prefix, names_longer_first, suffix)).otherwise(
        ANY_ENTITY_PATTERN
    )


def _build_mention_mapping(mentions: DataFrame, key: str | None) -> DataFrame:
    """Return each distinct ``mention`` with its ``n_rows``, ``kind`` and formatted ``surrogate``."""
    mention, kind, lead, body = (
        col(name) for name in ("mention", "kind", "lead", "body")
    )
    kind_matches = (
        when(
            mention.rlike(entity_kind.whole),
            struct(
                lit(entity_kind.name).alias("kind"),
                regexp_extract(mention, entity_kind.whole, 1).alias("lead"),
            ),
        )
        for entity_kind in ENTITY_KINDS
    )
    parsed_df = (
        mentions.groupBy("mention")
        .agg(count("*").alias("n_rows"))
        .select("*", inline(array(coalesce(*kind_matches))))
        .withColumn("body", substr(mention, length(lead) + 1))
        .withColumn("identity", normalize_identity(kind, body))
    )
    parsed_df = materialize(parsed_df)
    entities = materialize(parsed_df.select("kind", "identity").distinct())
    assigned_df = parsed_df.join(
        assign_surrogates(entities, key or _derive_corpus_key(entities)),
        ["kind", "identity"],
    )
    assigned_df = with_columns_evaluated_once(assigned_df, chars=split("surrogate", ""))
    surrogate = concat(lead, format_like_mention(kind, body, col("chars")))
    return materialize(
        assigned_df.select("mention", "n_rows", "kind", surrogate.alias("surrogate"))
    )


def _derive_corpus_key(entities: DataFrame) -> str:
    """Derive a 128-bit key that can only be reproduced from the full set of entities."""
    key_parts = (
        F.hex(bit_xor(xxhash64(lit(salt), sha2("identity", 256), "kind")))
        for salt in range(2)
    )
    return entities.agg(concat_ws("-", *key_parts)).first()[0]
