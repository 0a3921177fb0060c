"""Tag co-occurrence and clustering of tags into families."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from askmill.operators.cleaning import distinct_tags
from askmill.operators.components import connected_components
from askmill.operators.partitioning import salted_join
from askmill.sources.scratch import materialize

# Pair generation is split across tasks for questions with more distinct tags than this.
TAGS_PER_STRIPE = 128


def _count_tag_sets(corpus: DataFrame, tags: DataFrame) -> DataFrame:
    """Return each distinct, sorted set of ``tags`` with its question ``count``."""
    tag_sets = tags.groupBy("id").agg(sort_array(collect_set("tag")).alias("tags"))
    return materialize(
        tag_sets.join(corpus.select("id"), "id").groupBy("tags").count(), "tag-sets"
    )


def _count_questions_per_tag(tag_sets: DataFrame) -> DataFrame:
    exploded = tag_sets.select(explode("tags").alias("tag"), "count")
    return materialize(
        exploded.groupBy("tag").agg(F.sum("count").alias("count")), "tag-counts"
    )


def _count_tag_pairs(tag_sets: DataFrame, stripe: int) -> DataFrame:
    """Count co-occurrences per tag pair, returning ``(tag_a, tag_b, together)``.

    Only pairs that appear in the result are generated, and each set is exploded once regardless
    of how many questions share it. For large sets, the ``tag_a`` values are split into chunks of
    ``stripe`` tags and repartitioned across tasks.
    """
    set_size = size("tags")
    small_sets = tag_sets.filter(set_size <= stripe).withColumn("start", lit(1))
    large_set_stripes = (
        tag_sets.filter(set_size > stripe)
        .withColumn("start", explode(sequence(lit(1), set_size, lit(stripe))))
        .repartition(
            tag_sets.sparkSession.sparkContext.defaultParallelism, "start", "tags"
        )
    )
    left_tags = small_sets.unionByName(large_set_stripes).select(
        "*", posexplode(F.slice("tags", "start", stripe)).alias("offset", "tag_a")
    )
    remaining_tags = F.slice("tags", col("start") + col("offset") + 1, set_size)
    pairs = left_tags.select("tag_a", explode(remaining_tags).alias("tag_b"), "count")
    return pairs.groupBy("tag_a", "tag_b").agg(F.sum("count").alias("together"))


def _with_question_counts(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``count_a`` and ``count_b`` using salted joins.

    Question counts also estimate key skew, since frequent tags appear in many pairs.
    """
    for side, other_side in (("a", "b"), ("b", "a")):
        key_sizes = counts.withColumnRenamed("tag", f"tag_{side}")
        lookup = key_sizes.withColumnRenamed("count", f"count_{side}")
        pairs = salted_join(
            pairs, lookup, f"tag_{side}", f"tag_{other_side}", key_sizes=key_sizes
        )
    return pairs.select("tag_a", "tag_b", "together", "count_a", "count_b")


def tag_cooccurrence(
    corpus: DataFrame, tags: DataFrame, stripe: int = TAGS_PER_STRIPE
) -> DataFrame:
    """Compute the shared question count and Jaccard index for each co-occurring tag pair."""
    tag_sets = _count_tag_sets(corpus, tags)
    pairs = _with_question_counts(
        _count_tag_pairs(tag_sets, stripe), _count_questions_per_tag(tag_sets)
    )
    union_size = col("count_a") + col("count_b") - col("together")
    return pairs.withColumn("jaccard", col("together") / union_size)


def _tag_node(count_col: str, tag_col: str) -> Column:
    """Build a graph node struct that sorts the tag with the most questions first."""
    return struct((-col(count_col)).alias("rarity"), col(tag_col).alias("tag"))


def cluster_tags(
    corpus: DataFrame, tags: DataFrame, min_support: int = 2, min_overlap: float = 0.5
) -> DataFrame:
    """Cluster tags by co-occurrence and return each tag's ``family`` and ``family_size``.

    Two tags have an edge if they share at least ``min_support`` questions and more than
    ``min_overlap`` of the less frequent tag's questions. A family is a connected component of
    this graph, named after its most frequent tag.
    """
    corpus = materialize(corpus.select("id"), "corpus-ids")
    corpus_tags = materialize(distinct_tags(tags).join(corpus, "id"), "held-tags")
    counts = materialize(corpus_tags.groupBy("tag").count(), "tag-counts")
    # Tags below the minimum support cannot have edges, so prune them before generating pairs.
    frequent = counts.filter(col("count") >= min_support)
    tag_sets = _count_tag_sets(
        corpus, salted_join(corpus_tags, frequent, "tag", "id", key_sizes=frequent)
    )
    pairs = _count_tag_pairs(tag_sets, TAGS_PER_STRIPE).filter(
        col("together") >= min_support
    )
    edges = (
        _with_question_counts(pairs, counts)
        .filter(col("together") > least("count_a", "count_b") * min_overlap)
        .select(
            _tag_node("count_a", "tag_a").alias("a"),
            _tag_node("count_b", "tag_b").alias("b"),
        )
    )
    non_roots = connected_components(edges).select(
        "node.tag", col("root.tag").alias("family")
    )
    sizes = non_roots.groupBy("family").count()
    members = counts.join(non_roots, "tag", "left").select(
        "tag",
        col("count").alias("num_questions"),
        coalesce("family", "tag").alias("family"),
    )
    members_with_size = salted_join(
        members, sizes, "family", "tag", how="left", key_sizes=sizes
    )
    family_size = (zeroifnull("count") + 1).alias("family_size")
    return members_with_size.select("tag", "num_questions", "family", family_size)
