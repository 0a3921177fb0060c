"""Pseudonymize personal data with keyed surrogates, consistently across a corpus.

Names, e-mail addresses, phone, card, bank account and social security numbers, IP addresses and
access keys are replaced by values of the same kind, gender, script and format, so the text still
reads naturally. Two invariants hold across the corpus:

* Coreference: all mentions of an entity get the same surrogate.
* Uniqueness: no two entities share a surrogate, and no surrogate equals a real value in the corpus.

Surrogates are derived from an HMAC of the entity, so a guess cannot be verified without the key.
Collisions are resolved by retrying, using joins over the distinct entities only.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    inline,
    octet_length,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from askmill.llm.entities import (
    GENDERED_KINDS,
    UNGENDERED_KIND,
    generate_surrogate,
    find_mentions,
    format_surrogate,
)
from askmill.llm.frames import broadcast_if_small, temp_column_name, map_text_batches
from askmill.operators.partitioning import salted_join
from askmill.sources.scratch import materialize, temporary_table

MAX_ATTEMPTS = 40

_ENTITY = ["kind", "value"]
_MENTIONS = (
    "mentions array<struct<start: bigint, end: bigint, kind: string, value: string>>"
)
_REWRITTEN = (
    "text string, n_entities int,"
    " entities array<struct<start: bigint, end: bigint, kind: string, surrogate: string>>"
)


def _generate_candidates(entities: DataFrame, key: bytes, attempt: int) -> DataFrame:
    def add_surrogates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [
                generate_surrogate(key, attempt=attempt, **row)
                for row in batch.to_pylist()
            ]
            yield batch.append_column("surrogate", pa.array(values, pa.string()))

    return entities.mapInArrow(
        add_surrogates, "kind string, value string, surrogate string"
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct ``(kind, value)`` a unique ``surrogate`` that matches no real value.

    If several entities generate the same unused surrogate, the first in sort order keeps it. The
    returned mapping can reverse the pseudonymization, so it is as sensitive as the key.
    """
    pending = materialize(entities.select(_ENTITY).distinct(), "entities")
    reserved = pending.select(col("value").alias("surrogate"))
    assigned = []
    for attempt in range(MAX_ATTEMPTS):
        candidates = _generate_candidates(pending, key, attempt).groupBy("surrogate")
        deduped = candidates.agg(F.min(struct(*_ENTITY)).alias("entity"))
        accepted = deduped.join(reserved, "surrogate", "left_anti").select(
            "entity.*", "surrogate"
        )
        assigned.append(materialize(accepted, "surrogates"))
        reserved = reserved.union(assigned[-1].select("surrogate"))
        pending = materialize(
            pending.join(assigned[-1], _ENTITY, "left_anti"), "entities"
        )
        if pending.isEmpty():
            return reduce(DataFrame.union, assigned)
    raise RuntimeError(
        f"Too few free values to replace every {pending.first().kind} distinctly"
    )


def _resolve_genders(mentions: DataFrame) -> DataFrame:
    """Infer the gender of ungendered given names from their gendered mentions, if those all agree.

    This resolves ``Dr. Robin Gray`` in one text and ``Ms. Robin Gray`` in another to one entity.
    """
    genders = (
        mentions.filter(col("kind").isin(GENDERED_KINDS))
        .groupBy("value")
        .agg(when(F.min("kind") == F.max("kind"), F.min("kind")).alias("shown"))
    )
    is_ungendered = col("kind") == UNGENDERED_KIND
    resolved = salted_join(
        mentions.filter(is_ungendered), genders, "value", spread_by="row", how="left"
    )
    resolved = resolved.withColumn("kind", coalesce("shown", "kind")).drop("shown")
    return mentions.filter(~is_ungendered).unionByName(
        materialize(resolved, "given-names")
    )


def _apply_edits(texts: pa.Array, edits: pa.Array) -> dict[str, list]:
    rewritten = texts.to_pylist()
    entities = [[] for _ in range(len(texts))]
    for row, row_edits in enumerate(edits.to_pylist()):
        if not row_edits:
            continue
        text = rewritten[row]
        parts = []
        cursor = 0
        shift = 0
        for start, end, kind, surrogate in (edit.values() for edit in row_edits):
            formatted = format_surrogate(kind, surrogate, text[start:end])
            parts += [text[cursor:start], formatted]
            entities[row].append(
                (start + shift, start + shift + len(formatted), kind, formatted)
            )
            cursor = end
            shift = shift + len(formatted) - (end - start)
        rewritten[row] = "".join([*parts, text[cursor:]])
    return {
        "text": rewritten,
        "n_entities": [len(spans) for spans in entities],
        "entities": entities,
    }


def _row_key() -> Column:
    """Build a join key that handles null or duplicate ids and avoids skew from duplicate texts."""
    return struct(col("doc_id").alias("id"), xxhash64("text").alias("text_hash"))


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymize each full ``text`` and add ``n_entities`` and the replaced ``entities``.

    Each element of ``entities`` holds the ``kind``, the ``surrogate`` and its character offsets in
    the new text, ``start`` (zero-based) and ``end`` (exclusive); it never holds the original value.
    Texts without personal data, including null and empty ones, are unchanged. All rows are
    preserved, including duplicates and rows with a null ``doc_id``. Output columns overwrite input
    columns of the same name.
    """
    if not key:
        raise ValueError("Surrogates need a secret key")
    detected = map_text_batches(
        docs.select(_row_key().alias("row"), "text"),
        lambda texts: {"mentions": find_mentions(texts)},
        _MENTIONS,
        slice_bytes=4 << 20,
    )
    row_col = temp_column_name("row")
    edits_col = temp_column_name("edits")
    with temporary_table(
        detected.select("row", inline("mentions")), "mentions"
    ) as raw_mentions:
        mentions = _resolve_genders(raw_mentions)
        surrogates = assign_surrogates(mentions, key)
        sorted_edits = sort_array(
            collect_set(struct("start", "end", "kind", "surrogate"))
        )
        edits_by_row = materialize(
            salted_join(mentions, surrogates, _ENTITY, spread_by="row")
            .groupBy(col("row").alias(row_col))
            .agg(sorted_edits.alias(edits_col)),
            "edits",
        )
    edits_by_row = broadcast_if_small(
        edits_by_row, 2 * octet_length(to_json(edits_col))
    )
    joined = docs.join(edits_by_row, _row_key() == col(row_col), "left")
    return map_text_batches(joined, _apply_edits, _REWRITTEN, [col(edits_col)]).drop(
        row_col, edits_col
    )
