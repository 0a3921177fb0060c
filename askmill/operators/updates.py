"""Apply a change feed of questions to stored results.

Each update holds the full new state of one question. Updates are ordered by ``updated_at``, with
``update_id`` as the tiebreaker. Stored rows record the update that produced them, so duplicate and
stale updates are ignored.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    ifnull,
    inline,
    lit,
    max_by,
    sha2,
    struct,
    unhex,
    when,
)

from askmill.functions.numeric import rounded_ratio
from askmill.functions.posts import closed_status
from askmill.operators.cleaning import (
    collect_tags,
    build_full_corpus,
    first_missing_column,
)
from askmill.sources.corpus import corpus_table
from askmill.sources.key_ranges import build_key_range_filter
from askmill.sources.scratch import temporary_table
from askmill.sources.versioned import VersionedTable

_RECENCY_COLUMNS = ("updated_at", "update_id")
_METADATA_COLUMNS = ("owneruserid", "creationdate", "closeddate", "score")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per question, using partial aggregation before the shuffle."""
    latest = max_by(struct(*updates.drop("id").columns), struct(*_RECENCY_COLUMNS))
    return updates.groupBy("id").agg(latest.alias("latest")).select("id", "latest.*")


def get_unapplied_updates(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest updates newer than their ``stored`` row, which is attached as a struct."""
    latest = get_latest_updates(updates)
    # Unlike the left join, a semi join can broadcast a small batch to avoid shuffling all stored rows.
    matched = stored.join(latest, "id", "left_semi")
    existing = matched.select("id", struct(*stored.drop("id").columns).alias("stored"))
    stored_recency = struct(
        *(col("stored")[name].alias(name) for name in _RECENCY_COLUMNS)
    )
    # Nulls sort first within a struct, so questions with no prior update always pass the filter.
    return latest.join(existing, "id", "left").filter(
        struct(*_RECENCY_COLUMNS) > stored_recency
    )


def merge_into_corpus(
    spark: SparkSession, path: str, updates: DataFrame, tags: DataFrame
) -> None:
    """Insert, update and delete rows of the stored corpus in a single idempotent merge.

    Only changed questions are cleaned and written; the stored text is never read.
    """
    table = corpus_table(spark, path)
    key_range_filter = build_key_range_filter(updates, "id")
    applied = (
        table.read()
        .filter(key_range_filter & col("update_id").isNotNull())
        .select("id", *_RECENCY_COLUMNS)
    )
    with temporary_table(
        get_unapplied_updates(updates, applied).drop("stored"), "updates"
    ) as unapplied:
        if unapplied.isEmpty():
            return
        tag_lists = collect_tags(
            tags.filter(key_range_filter).join(unapplied, "id", "left_semi")
        )
        upserts = build_full_corpus(unapplied, tag_lists)
        deletes = unapplied.select("id", *_RECENCY_COLUMNS).join(
            upserts, "id", "left_anti"
        )
        changes = upserts.withColumn("removed", lit(False)).unionByName(
            deletes.withColumn("removed", lit(True)), allowMissingColumns=True
        )
        table.upsert((table.latest_version() or 0) + 1, changes)


def corpus_changes(old_corpus: DataFrame, new_corpus: DataFrame) -> DataFrame:
    """Return the ``change`` type and the old and new score and length for each id in either corpus.

    Title and body are compared by a SHA-256 digest of their full contents to avoid shuffling them.
    """
    column_hashes = (ifnull(sha2(name, 256), lit("null")) for name in ("title", "body"))
    digest = unhex(sha2(concat_ws(" ", *column_hashes), 256)).alias("digest")

    def select_state(corpus: DataFrame, name: str) -> DataFrame:
        return corpus.select(
            "id", struct(*_METADATA_COLUMNS, digest, "text_length").alias(name)
        )

    before, after = col("before"), col("after")
    change = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .when(before.eqNullSafe(after), "unchanged")
        .otherwise("changed")
    )
    measures = [
        col(side)[name].alias(f"{name}_{side}")
        for name in ("score", "text_length")
        for side in ("before", "after")
    ]
    joined = select_state(old_corpus, "before").join(
        select_state(new_corpus, "after"), "id", "full"
    )
    return joined.select("id", change.alias("change"), *measures)


@dataclass(frozen=True)
class ScoreTotals:
    """Incrementally maintained ``count`` and ``avg_score`` of complete questions per ``key``.

    ``members`` has ``(id, uses)``: the questions to include and how many times each is counted.
    ``key`` is either another of its columns, such as the tag, or ``status``. Materialize
    ``members`` with ``materialize_sorted_by_key``.

    A ledger table tracks each question's current contribution. An update retracts that contribution
    and adds the new one, so other questions are not reaggregated. The ledger is written last and
    determines the committed version; after an interruption the uncommitted version is rewritten.
    """

    path: str
    key: str
    members: DataFrame

    def start(self, questions: DataFrame) -> None:
        """Initialize the totals from ``questions``. Does nothing if already initialized."""
        if self._ledger.latest_version() is not None:
            return
        initial_questions = questions.withColumns(
            dict.fromkeys(_RECENCY_COLUMNS, lit(None))
        )
        with temporary_table(self._states(initial_questions), "states") as states:
            contributions = self._contributions(
                states.withColumn("sign", lit(1)), self.members
            )
            self._totals.publish(0, self._sum(contributions))
            self._ledger.publish(0, states)

    def apply(self, updates: DataFrame) -> None:
        """Apply a batch of updates to the totals."""
        version = self._next_version()
        addition = struct("status", "score", lit(1).alias("sign"))
        retraction = struct("stored.status", "stored.score", lit(-1).alias("sign"))
        key_range_filter = build_key_range_filter(updates, "id")
        unapplied = get_unapplied_updates(
            self._states(updates), self._ledger.read().filter(key_range_filter)
        )
        with temporary_table(unapplied, "changes") as changes:
            signed_states = changes.select("id", inline(array(addition, retraction)))
            previous_totals = self._totals.read(before=version).drop("avg_score")
            deltas = self._contributions(
                signed_states, self.members.filter(key_range_filter)
            )
            self._totals.publish(
                version, self._sum(previous_totals.unionByName(deltas))
            )
            self._ledger.upsert(version, changes)

    def read(self, version: int | None = None) -> DataFrame:
        """Return the latest totals, or the totals after ``version`` batches.

        Groups that become empty are retained with a count of 0.
        """
        before = self._next_version() if version is None else version + 1
        return self._totals.read(before).drop("score_sum")

    @property
    def _ledger(self) -> VersionedTable:
        schema = "id bigint, updated_at timestamp_ntz, update_id bigint, status string, score int"
        return VersionedTable(
            self.members.sparkSession, f"{self.path}/ledger", schema, ["id"]
        )

    @property
    def _totals(self) -> VersionedTable:
        schema = f"{self.key} string, count bigint, score_sum bigint, avg_score double"
        return VersionedTable(self.members.sparkSession, f"{self.path}/totals", schema)

    def _next_version(self) -> int:
        latest = self._ledger.latest_version()
        if latest is None:
            raise FileNotFoundError(f"No totals at {self.path}: start them first")
        return latest + 1

    @staticmethod
    def _states(questions: DataFrame) -> DataFrame:
        """Build ledger rows. Incomplete questions get a null score and are excluded from totals."""
        return questions.select(
            "id",
            *_RECENCY_COLUMNS,
            closed_status(col("closeddate")).alias("status"),
            when(first_missing_column().isNull(), col("score")).alias("score"),
        )

    def _contributions(self, signed_states: DataFrame, members: DataFrame) -> DataFrame:
        count = col("sign").cast("bigint") * col("uses")
        scored_members = signed_states.filter(col("score").isNotNull()).join(
            members, "id"
        )
        return scored_members.select(
            self.key, count.alias("count"), (count * col("score")).alias("score_sum")
        )

    def _sum(self, contributions: DataFrame) -> DataFrame:
        count = F.sum("count")
        score_sum = F.sum("score_sum")
        return contributions.groupBy(self.key).agg(
            count.alias("count"),
            score_sum.alias("score_sum"),
            rounded_ratio(score_sum, count).alias("avg_score"),
        )
