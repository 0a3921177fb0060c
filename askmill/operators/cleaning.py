"""Clean raw questions and answers, join them to their tags, and audit the dropped rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    coalesce,
    collect_list,
    count,
    explode,
    flatten,
    isnull,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from askmill.functions.numeric import cast_numeric, sum_or_zero
from askmill.functions.text import concat_text, strip_html, text_length
from askmill.operators.partitioning import ROWS_PER_SALT, salted_join
from askmill.operators.selection import REQUIRED_COLUMNS, drop_incomplete


def add_text(questions: DataFrame) -> DataFrame:
    """Add ``body_clean``, ``text`` (title and clean body, space-separated) and ``text_length``."""
    return (
        questions.withColumn("body_clean", strip_html(F.col("body")))
        .withColumn("text", concat_text(F.col("title"), F.col("body_clean")))
        .withColumn("text_length", text_length(F.col("text")))
    )


def html_to_text(df: DataFrame, col: str) -> DataFrame:
    """Replace the HTML column ``col`` with its plain ``text`` and ``text_length``."""
    stripped = df.withColumn("text", strip_html(F.col(col))).drop(col)
    return stripped.withColumn("text_length", text_length(F.col("text")))


def clean_questions(questions: DataFrame) -> DataFrame:
    """Drop incomplete questions and add the derived text columns.

    Scores are cast after filtering, so rows with a non-null but unparseable score are kept.
    """
    complete = drop_incomplete(questions)
    return add_text(complete.withColumn("score", cast_numeric(F.col("score"), "int")))


def deduplicate_tags_with_counts(tags: DataFrame) -> DataFrame:
    """Deduplicate tag rows, recording the number of occurrences in ``copies``."""
    return tags.groupBy("id", "tag_pos", "tag").agg(count("*").alias("copies"))


def collect_deduplicated_tags(deduplicated_tags: DataFrame) -> DataFrame:
    """Like :func:`collect_tags` for deduplicated rows; also returns sorted ``tag_entries``."""
    has_tag = F.col("tag").isNotNull()
    entries = sort_array(
        collect_list(when(has_tag, struct("tag_pos", "tag", "copies")))
    )
    first_entry = F.min(when(has_tag, struct("tag_pos", "tag")))
    runs = transform(
        "tag_entries", lambda e: array_repeat(e["tag"], e["copies"].cast("int"))
    )
    return (
        deduplicated_tags.groupBy("id")
        .agg(entries.alias("tag_entries"), first_entry["tag"].alias("primary_tag"))
        .withColumn("tag_list", flatten(runs))
        .withColumn("tags_string", array_join("tag_list", " "))
        .select("id", "tag_list", "tags_string", "primary_tag", "tag_entries")
    )


def collect_tags(tags: DataFrame) -> DataFrame:
    """Aggregate non-null tags per id into ``tag_list``, ``tags_string`` and ``primary_tag``.

    Tags are ordered by position. Duplicates are preserved but shuffled as one row with a count.
    The primary tag is aggregated separately so Spark can prune the list when it is unused.
    """
    return collect_deduplicated_tags(deduplicate_tags_with_counts(tags)).drop(
        "tag_entries"
    )


def primary_tags(tags: DataFrame) -> DataFrame:
    """Return the first non-null tag for each id as ``(id, primary_tag)``."""
    return collect_tags(tags).select("id", "primary_tag")


def attach_tags(questions: DataFrame, collected_tags: DataFrame) -> DataFrame:
    """Join questions to their collected tags, dropping untagged questions and orphan tags."""
    return questions.join(collected_tags, "id")


def questions_clean(questions: DataFrame, tags: DataFrame) -> DataFrame:
    """Build the corpus: complete questions that have a tag row, with their text and tags.

    Text is derived before the join, so a query that needs only its length shuffles no text.
    """
    return attach_tags(clean_questions(questions), collect_tags(tags))


def build_full_corpus(questions: DataFrame, collected_tags: DataFrame) -> DataFrame:
    """Build the same corpus as :func:`questions_clean`, optimized for reading all columns.

    Text is derived after the join, so only the raw body is shuffled, not its two derived columns.
    """
    corpus = clean_questions(attach_tags(questions, collected_tags))
    tag_columns = collected_tags.drop("id").columns
    return corpus.select(*corpus.drop(*tag_columns).columns, *tag_columns)


def tagged_ids(tags: DataFrame) -> DataFrame:
    """Return the distinct ids that have at least one tag row."""
    return tags.select("id").distinct()


def distinct_tags(tags: DataFrame) -> DataFrame:
    """Return the distinct ``(id, tag)`` pairs, excluding null tags."""
    return tags.filter(F.col("tag").isNotNull()).select("id", "tag").distinct()


def tag_question_pairs(
    tags: DataFrame, corpus: DataFrame, run_length: int = ROWS_PER_SALT
) -> DataFrame:
    """Join every tag row, including duplicates, to its question.

    Duplicates are run-length encoded for the join, in runs of at most ``run_length`` rows, so
    that they can be exploded across multiple tasks.
    """
    run_start = explode(sequence(lit(0), F.col("copies") - 1, lit(run_length)))
    runs = deduplicate_tags_with_counts(tags).withColumn("first_copy", run_start)
    joined = salted_join(
        runs,
        corpus,
        "id",
        spread_by=struct("tag_pos", "first_copy"),
        key_sizes=tags.groupBy("id").count(),
        rows_per_salt=run_length,
    )
    rows_in_run = least(F.col("copies") - F.col("first_copy"), lit(run_length))
    exploded = joined.withColumn("copy", explode(sequence(lit(1), rows_in_run)))
    return exploded.drop("copies", "first_copy", "copy")


def first_missing_column() -> Column:
    """Return ``null_<column>`` for the first null required column, or null if there is none."""
    return coalesce(*(when(isnull(name), f"null_{name}") for name in REQUIRED_COLUMNS))


def rejected_questions(questions: DataFrame, tags: DataFrame) -> DataFrame:
    """Return ``(id, reason)`` for each question excluded from the corpus."""
    flagged = questions.select("id", first_missing_column().alias("missing")).join(
        tagged_ids(tags).withColumn("tagged", lit(True)), "id", "left"
    )
    reason = coalesce("missing", when(isnull("tagged"), "untagged"))
    return flagged.select("id", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def cleaning_funnel(questions: DataFrame, tags: DataFrame) -> DataFrame:
    """Return one row of kept and dropped counts for each cleaning stage, computed in one pass."""
    question_rows = questions.select(
        "id",
        lit(1).alias("loaded"),
        first_missing_column().isNull().cast("int").alias("complete"),
    )
    tag_rows = tags.select("id", lit(1).alias("tag_rows"))
    counts_by_id = (
        question_rows.unionByName(tag_rows, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            *(
                sum_or_zero(F.col(n)).alias(n)
                for n in ("loaded", "complete", "tag_rows")
            )
        )
    )
    loaded = F.col("loaded")
    complete = F.col("complete")
    tag_count = F.col("tag_rows")
    is_matched = F.col("id").isNotNull() & (loaded > 0) & (tag_count > 0)
    return counts_by_id.agg(
        sum_or_zero(loaded).alias("questions_loaded"),
        sum_or_zero(tag_count).alias("tags_loaded"),
        sum_or_zero(loaded - complete).alias("dropped_for_nulls"),
        sum_or_zero(complete).alias("after_cleaning"),
        sum_or_zero(when(is_matched, complete)).alias("after_tag_join"),
        sum_or_zero(when(~is_matched, tag_count)).alias("orphan_tag_rows"),
    )


def answers_clean(answers: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return complete, deduplicated answers to corpus questions, with text and ``primary_tag``.

    The question lookup uses only ids. Text is shuffled once, by answer id, so a question with
    many answers does not cause partition skew.
    """
    answer_texts = html_to_text(drop_incomplete(answers, ["body", "score"]), "body")
    answer_keys = answers.select("id", "parentid").distinct()
    parents = corpus.select(F.col("id").alias("parentid"), "primary_tag")
    answer_tags = salted_join(answer_keys, parents, "parentid", "id").select(
        "id", "primary_tag"
    )
    return (
        answer_texts.select(
            "id", "parentid", "creationdate", "score", "text", "text_length"
        )
        .dropDuplicates(["id"])
        .join(answer_tags, "id")
    )
