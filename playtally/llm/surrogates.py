"""Pseudonymize PII in text with synthetic values of the same kind, using only built-in DataFrame functions."""

import hmac
import re
from collections.abc import Callable, Mapping
from itertools import count, groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    row_number,
    size,
    split,
    str_to_map,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from playtally.llm.entities import (
    GIVEN_NAMES,
    ENTITY_KINDS,
    NAME,
    NAME_WORD,
    PATTERN_KINDS,
    TITLES,
    WORD_END,
    WORD_START,
    EntityKind,
)
from playtally.llm.lookalikes import hmac_sha256
from playtally.llm.tasks import stored
from playtally.operators.decoding import with_decoded
from playtally.operators.skew import split_join

NameLists = Mapping[tuple[str, str], list[str]]

# After this many collisions the surrogate format is widened, so retries terminate even if the original format is exhausted.
_MAX_FORMAT_PRESERVING_ATTEMPTS = 8
_ROW_KEY = ["id_hash", "text_hash"]
_ENTITY_KEY = ["kind", "identity"]
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


def replace_personal_data(
    docs: DataFrame, key: bytes, given_names: NameLists = GIVEN_NAMES
) -> DataFrame:
    """Replace PII in `docs` (doc_id, text, ...) with surrogates, and add their kinds and spans as `surrogates`.

    Detects email and IP addresses, phone and social security numbers, card and bank account numbers with
    valid check digits, passwords, access keys and names; see `entities`. Once a full name starting with a
    title or one of `given_names` is found, its words are replaced throughout that text. Spans are zero-based,
    end-exclusive character offsets into the output text.

    A surrogate preserves the format, script and, for names, gender of the original value. Across all of
    `docs`, an entity maps to one surrogate regardless of formatting, and distinct entities get distinct surrogates.
    No surrogate equals a value found in `docs`, except that listed given names are permuted among themselves. Output
    is deterministic for the same `key` and texts. The key appears in the query plan, so treat event logs as secret.
    As an exception, the compressed and expanded forms of an IPv6 address count as two entities.

    All rows are preserved, including duplicates and null ids. Null text and text without PII are
    unchanged. An existing `surrogates` column is overwritten.
    """
    row_key_columns = [
        xxhash64("doc_id").alias("id_hash"),
        xxhash64("text").alias("text_hash"),
    ]
    mentions = stored(
        _extract_mentions(docs.select(*row_key_columns, "text"), given_names)
    )
    valid = mentions.filter(col("is_valid"))
    invalid = mentions.filter(~col("is_valid"))
    surrogates = assign_surrogates(
        valid.select(*_ENTITY_KEY).distinct(), key, given_names
    )
    edits = _collect_replacements(
        split_join(valid, surrogates, _ENTITY_KEY, "id_hash").unionByName(
            invalid, allowMissingColumns=True
        )
    )

    joined = (
        docs.drop("surrogates")
        .select(*row_key_columns, struct("*").alias("doc"))
        .join(edits, _ROW_KEY, "left")
    )
    gaps = split(col("doc.text"), col("pattern"))
    rewritten = array_join(
        zip_with(
            gaps,
            "replacements",
            lambda gap, replacement: concat_ws("", gap, replacement),
        ),
        "",
    )
    text = when(col("replacements").isNull(), col("doc.text")).otherwise(rewritten)
    spans = coalesce("spans", array().cast(_SPANS_SCHEMA)).alias("surrogates")
    return joined.select(col("doc").withField("text", text).alias("doc"), spans).select(
        "doc.*", "surrogates"
    )


def _dispatch_by_kind(build_expr: Callable[[EntityKind], Column]) -> Column:
    return coalesce(
        *(when(col("kind") == kind.name, build_expr(kind)) for kind in ENTITY_KINDS)
    )


def _build_mention_pattern(text: Column, name_words: Column) -> Column:
    """Build the regex that matches PII mentions in `text`, including `name_words`; null if there can be none.

    Each alternative adds matching cost at every word, so only the kinds whose hint matches the text are included.
    """
    kind_patterns = (
        when(text.rlike(hint), "|".join(kind.pattern for kind in kinds))
        for hint, kinds in groupby(PATTERN_KINDS, attrgetter("hint"))
    )
    name_pattern = when(
        name_words != "",
        concat(lit(f"(?={NAME.hint})(?:"), name_words, lit(f"){WORD_END}")),
    )
    return concat(
        lit(f"{WORD_START}(?:"),
        nullif(concat_ws("|", *kind_patterns, name_pattern), lit("")),
        lit(")"),
    )


def _extract_name_words(text: Column, given_names: NameLists) -> Column:
    given_name_pattern = (
        "|".join(re.escape(name) for names in given_names.values() for name in names)
        or "(?!)"
    )
    prefix_pattern = rf"(?=[\p{{Lu}}г]){WORD_START}(?:(?:(?:{TITLES}) ){{1,3}}|(?=(?:{given_name_pattern}) {NAME_WORD}))"
    full_names = regexp_extract_all(
        text, lit(rf"{prefix_pattern}({NAME_WORD}(?:[ -]{NAME_WORD}){{0,3}})"), 1
    )
    return array_join(array_distinct(split(array_join(full_names, " "), "[ -]")), "|")


def _extract_mentions(texts: DataFrame, given_names: NameLists) -> DataFrame:
    """Return one row per mention with its index (`place`), preceding `gap` length, prefix (`lead`), `value` and entity."""
    with_names = with_decoded(
        texts, "names", _extract_name_words(col("text"), given_names)
    )
    with_pattern = with_decoded(
        with_names, "pattern", _build_mention_pattern(col("text"), col("names"))
    )
    pattern = col("pattern")
    matched = with_decoded(
        with_pattern, "found", regexp_extract_all("text", pattern, 0)
    ).filter(size("found") > 0)
    gap_lengths = transform(split("text", pattern), lambda gap: length(gap))
    pairs = zip_with(
        "found",
        gap_lengths,
        lambda mention, gap: struct(mention.alias("mention"), gap.alias("gap")),
    )
    exploded = matched.select(
        *_ROW_KEY,
        pattern,
        posexplode(F.slice(pairs, 1, size("found"))).alias("place", "pair"),
    )

    mention = col("pair.mention")
    matching_kinds = [
        when(mention.rlike(f"^(?:{kind.pattern})$"), kind.name)
        for kind in PATTERN_KINDS
    ]
    # Keep the pattern on the first mention only; it is needed once per text, to split the text again.
    pattern_if_first = when(col("place") == 0, pattern)
    return (
        exploded.withColumns(
            {
                "kind": coalesce(*matching_kinds, lit(NAME.name)),
                "pattern": pattern_if_first,
                "gap": col("pair.gap"),
            }
        )
        .withColumn(
            "lead",
            _dispatch_by_kind(
                lambda kind: regexp_extract(mention, f"^(?:{kind.lead})", 0)
            ),
        )
        .withColumn("value", substr(mention, length("lead") + 1))
        .withColumn(
            "identity", _dispatch_by_kind(lambda kind: kind.identity(col("value")))
        )
        .withColumn(
            "is_valid", _dispatch_by_kind(lambda kind: kind.is_valid(col("value")))
        )
        .drop("pair")
        .distinct()
    )


def assign_surrogates(
    entities: DataFrame, key: bytes, given_names: NameLists = GIVEN_NAMES
) -> DataFrame:
    """Assign each distinct entity (kind, identity) a unique `surrogate` that does not collide with a real identity.

    Candidates are derived from each entity's HMAC. On a collision, real identities and already assigned
    surrogates take precedence, followed by the smallest identity. Unassigned entities retry with a new candidate.
    """
    identity = col("identity")
    mapped_name = when(
        col("kind") == NAME.name, _build_name_mapping(key, given_names)[identity]
    )
    assignments = entities.withColumn("surrogate", mapped_name)
    for attempt in count():
        extra_length = lit(max(0, attempt + 1 - _MAX_FORMAT_PRESERVING_ATTEMPTS))
        seeded = with_decoded(
            assignments,
            "seed",
            hmac_sha256(key, concat_ws("\0", "kind", identity, lit(attempt))),
        )
        candidate = _dispatch_by_kind(
            lambda kind: kind.invent(identity, col("seed"), extra_length)
        )
        is_new = col("surrogate").isNull().alias("is_new")
        candidates = seeded.select(
            *_ENTITY_KEY, coalesce("surrogate", candidate).alias("claim"), is_new
        )
        reserved = assignments.select("kind", lit(None), identity, lit(False))
        is_first = (
            row_number().over(
                Window.partitionBy("kind", "claim").orderBy("is_new", identity)
            )
            == 1
        )
        surrogate = when(~col("is_new") | is_first, col("claim")).alias("surrogate")
        assignments = stored(
            candidates.union(reserved)
            .select(*_ENTITY_KEY, surrogate)
            .filter(identity.isNotNull())
        )
        if assignments.filter(col("surrogate").isNull()).isEmpty():
            return assignments


def _build_name_mapping(key: bytes, given_names: NameLists) -> Column:
    """Build a map column that cyclically permutes each list of given names, in an order determined by `key`."""
    mapping = {}
    for names in given_names.values():
        unmapped = {name.lower() for name in names} - mapping.keys()
        shuffled = sorted(
            unmapped, key=lambda name: hmac.digest(key, name.encode(), "sha256")
        )
        mapping |= {
            name: surrogate
            for name, surrogate in zip(shuffled, shuffled[1:] + shuffled[:1])
            if name != surrogate
        }
    return str_to_map(
        lit(",".join(f"{name}:{surrogate}" for name, surrogate in mapping.items()))
    )


def _collect_replacements(mentions: DataFrame) -> DataFrame:
    """Aggregate each text's mentions into ordered `replacements` and their `spans` in the output text."""
    rendered = _dispatch_by_kind(
        lambda kind: kind.render(col("value"), col("surrogate"))
    )
    value = when(col("is_valid"), rendered).otherwise(col("value"))
    running_window = (
        Window.partitionBy(*_ROW_KEY)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    end = F.sum(col("gap") + length("lead") + length("value")).over(running_window)
    with_offsets = mentions.withColumn("value", value).withColumn("end", end)
    span = when(
        col("is_valid"),
        struct("kind", (col("end") - length("value")).alias("start"), "end"),
    )
    edits = array_sort(
        collect_list(
            struct("place", concat("lead", "value").alias("text"), span.alias("span"))
        )
    )
    return with_offsets.groupBy(*_ROW_KEY).agg(
        F.max("pattern").alias("pattern"),
        edits["text"].alias("replacements"),
        array_compact(edits["span"]).alias("spans"),
    )
