"""Pseudonymize personal data with keyed surrogates, using only native Spark expressions.

Each entity maps to one surrogate across the corpus regardless of spelling, so references stay
consistent. No two entities share a surrogate. Except for given names, which are permuted within
their lists, no surrogate equals a real value in the corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthcast.llm import lookalikes
from monthcast.llm.entities import (
    FEMALE,
    GIVEN_NAME,
    LOOKALIKE,
    MALE,
    mention_pattern,
    extract_name_words,
    extract_person_mentions,
    parse_mention,
    extract_titled_names,
)
from monthcast.llm.frames import (
    with_join_hint,
    unique_column_name,
    materialize,
    text_key,
    with_finding,
)

_ENTITY = ["kind", "value"]
_FORMAT = ["kind", "format"]
_OFFER = ["kind", "surrogate"]
# After _DRAWS collisions, an entity's format may be nearly exhausted. That is impossible with
# _ROOM_PER_ENTITY surrogates per corpus entity, so larger formats are never enumerated.
_DRAWS, _ROOM_PER_ENTITY = 3, 16
_ENTITIES_PER_BUCKET = 4096


def replace_entities(
    docs: DataFrame, key: str, count_as: str | None = None
) -> DataFrame:
    """Replace the names, addresses, numbers and secrets that ``entities`` detects in ``text``.

    Anyone with ``key`` can test guesses of the original values. The key appears in query plans, so
    protect the event logs too. ``count_as`` names a column to add or overwrite with the number of
    mentions.

    The full text is searched. Null texts and texts without mentions are unchanged. IDs are ignored,
    duplicate rows are rewritten identically, and other columns pass through. Empty input returns an
    empty DataFrame.
    """
    if not key:
        raise ValueError("the key must not be empty")
    mentions = _extract_mentions(docs)
    entities = mentions.groupBy(*_ENTITY).agg(
        F.zeroifnull(F.sum("gender")).alias("gender")
    )
    surrogates = build_surrogate_table(materialize(entities, "entities"), key)
    replacement = lookalikes.render_surrogate(
        F.col("mention"), F.col("surrogate")
    ).alias("replacement")
    finding = F.struct(
        F.max("names").alias("names"),
        F.sort_array(F.collect_list(F.struct("position", replacement)))[
            "replacement"
        ].alias("new"),
        F.count_if(F.col("kind") != LOOKALIKE).cast("int").alias("count"),
    )
    edits = (
        mentions.join(with_join_hint(surrogates), _ENTITY)
        .groupBy("text_key")
        .agg(finding.alias("finding"))
    )

    edit_col_name = unique_column_name(docs, f"{count_as}_edits")
    edit = F.col(edit_col_name)
    segments = F.split("text", mention_pattern(edit["names"]))
    rewritten_text = F.array_join(
        F.zip_with(segments, edit["new"], lambda a, b: F.concat_ws("", a, b)), ""
    )
    updates = {"text": F.when(edit.isNull(), F.col("text")).otherwise(rewritten_text)}
    if count_as:
        updates[count_as] = F.zeroifnull(edit["count"])
    return (
        with_finding(docs, materialize(edits, "edits"), edit_col_name)
        .withColumns(updates)
        .drop(edit_col_name)
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return the parsed mentions of each distinct text. Only its first mention has ``names``."""
    people = F.col("people")
    texts = docs.select(
        "text", extract_person_mentions(F.col("text")).alias("people")
    ).withColumns(
        {
            "names": extract_name_words(people),
            "women": extract_titled_names(people, FEMALE),
            "men": extract_titled_names(people, MALE),
        }
    )
    matches = F.regexp_extract_all("text", mention_pattern(F.col("names")), 0)
    is_female, is_male = (
        F.array_contains(col_name, F.col("mention")) for col_name in ("women", "men")
    )
    mentions = texts.select(
        "*", F.posexplode(matches).alias("position", "mention")
    ).select(
        text_key().alias("text_key"),
        "position",
        "mention",
        F.when(F.col("position") == 0, F.col("names")).alias("names"),
        F.when(is_female, FEMALE).when(is_male, MALE).alias("gender"),
    )
    parsed = mentions.distinct().withColumn("mention", parse_mention(F.col("mention")))
    return materialize(parsed, "mentions").select("*", "mention.kind", "mention.value")


def build_surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """Materialize a mapping from each distinct ``kind`` and ``value`` to a ``surrogate``.

    ``gender`` is positive for female given names and negative for male ones. Each entity samples a
    candidate from its format using a keyed hash. Candidates that are real values or already
    assigned are rejected. If entities collide on a candidate, the smallest value gets it and the
    rest retry. Surrogates are therefore stable across corpora unless a collision occurs.

    For a nearly exhausted format, the remaining surrogates are assigned in keyed hash order. An
    entity falls back to the next tier of formats only when none remain.
    """
    name_mapping = lookalikes.build_given_name_mapping(key)
    kind = F.col("kind")
    value = F.col("value")
    format_col = F.col("format")
    mapped_name = F.create_map(*map(F.lit, chain.from_iterable(name_mapping.items())))[
        value
    ]
    fixed_surrogate = F.when(kind == GIVEN_NAME, mapped_name).when(
        kind == LOOKALIKE, value
    )
    assigned = entities.filter(fixed_surrogate.isNotNull()).select(
        *_ENTITY, fixed_surrogate.alias("surrogate")
    )
    pending = entities.filter(fixed_surrogate.isNull()).withColumn("tier", F.lit(0))
    entity_format = lookalikes.surrogate_format(
        kind, value, F.col("gender"), F.col("tier")
    )

    def filter_available(df: DataFrame) -> DataFrame:
        reserved = assigned.select(*_OFFER).union(entities.select(*_ENTITY))
        return df.filter(~F.col("surrogate").isin(*name_mapping)).join(
            with_join_hint(reserved), _OFFER, "anti"
        )

    for attempt in count():
        salt = f"{key}\n{attempt}"
        pending_with_format = pending.withColumn("format", entity_format)
        candidates = pending_with_format.withColumn(
            "surrogate",
            lookalikes.surrogate_from_seed(kind, format_col, _salted_hash(salt, value)),
        )
        if attempt >= _DRAWS:
            candidates = materialize(candidates, "formats")
            should_enumerate = (
                lookalikes.count_possible_surrogates(format_col)
                <= _ROOM_PER_ENTITY * entities.count()
            )
            enumerated = _assign_surrogates(
                candidates.filter(should_enumerate).drop("surrogate"),
                filter_available,
                salt,
            )
            candidates = candidates.filter(~should_enumerate).unionByName(enumerated)
        candidates = materialize(candidates.drop("format"), "proposals")
        accepted = (
            filter_available(candidates)
            .groupBy(*_OFFER)
            .agg(F.min(value).alias("value"))
        )
        assigned = materialize(assigned.unionByName(accepted), "surrogates")
        pending = candidates.join(with_join_hint(assigned), _ENTITY, "anti").drop(
            "surrogate"
        )
        if pending.isEmpty():
            return assigned


def _assign_surrogates(
    pending: DataFrame, filter_available: Callable[[DataFrame], DataFrame], salt: str
) -> DataFrame:
    """Match entities to unused surrogates of their format, or increment ``tier`` if none remain.

    Both sides are hash-bucketed within each format and joined on their rank in the bucket.
    Unmatched entities are retried on the next attempt.
    """
    format_col = F.col("format")
    start_index = F.col("first")
    max_index = lookalikes.count_possible_surrogates(format_col).cast("long") - 1
    indices = F.sequence(
        start_index, F.least(start_index + _ENTITIES_PER_BUCKET - 1, max_index)
    )
    surrogate = lookalikes.surrogate_from_index(
        F.col("kind"), format_col, F.col("number")
    )
    candidates = (
        pending.select(*_FORMAT)
        .distinct()
        .withColumn(
            "first",
            F.explode(F.sequence(F.lit(0), max_index, F.lit(_ENTITIES_PER_BUCKET))),
        )
        .repartition(*_FORMAT, "first")
        .withColumn("number", F.explode(indices))
        .select(*_FORMAT, surrogate.alias("surrogate"))
    )
    available = materialize(
        filter_available(materialize(candidates, "stand-ins")), "free-stand-ins"
    )
    bucket_counts = available.groupBy(*_FORMAT).agg(
        F.ceil(F.count("*") / _ENTITIES_PER_BUCKET).alias("n_lanes")
    )
    bucket_counts, bucket_keys = with_join_hint(materialize(bucket_counts, "lanes")), [
        *_FORMAT,
        "lane",
    ]

    def rank_within_buckets(df: DataFrame, col_name: str) -> DataFrame:
        sort_key = _salted_hash(salt, F.col(col_name))
        bucketed = df.join(bucket_counts, _FORMAT).withColumn(
            "lane", F.pmod(F.xxhash64(sort_key), "n_lanes")
        )
        rank = F.row_number().over(Window.partitionBy(*bucket_keys).orderBy(sort_key))
        return bucketed.withColumn("rank", rank).drop("n_lanes")

    paired = rank_within_buckets(pending, "value").join(
        rank_within_buckets(available, "surrogate"), [*bucket_keys, "rank"], "left"
    )
    next_tier_entities = pending.join(bucket_counts, _FORMAT, "anti").withColumn(
        "tier", F.col("tier") + 1
    )
    return paired.drop("lane", "rank").unionByName(
        next_tier_entities, allowMissingColumns=True
    )


def _salted_hash(salt: str, value: Column) -> Column:
    return F.sha2(F.concat_ws("\n", F.lit(salt), "kind", value), 256)
