"""DuckDB SQL for the corpus and other fragments shared by the reference queries."""

from askmill.settings import CLASSES, TRACKED_TAGS

CLASS_LIST = str(CLASSES)
TRACKED_LIST = str(TRACKED_TAGS)

CLASS_TABLE = f"""
classes(place, class) AS (VALUES {", ".join(map(str, enumerate(CLASSES, start=1)))})"""

COMPLETENESS_PREDICATE = "title IS NOT NULL AND body IS NOT NULL AND score IS NOT NULL"

TAG_LISTS = """
tag_lists AS (
    SELECT id, count(tag)::INT AS tag_count,
        coalesce(string_agg(tag, ' ' ORDER BY tag_pos), '') AS tags_string,
        first(tag ORDER BY tag_pos) FILTER (tag IS NOT NULL) AS primary_tag
    FROM question_tags GROUP BY id
)"""


def build_corpus_ctes(questions_table: str) -> str:
    """Build the ``tag_lists`` CTE and a ``corpus`` CTE that reads from ``questions_table``."""
    return f"""{TAG_LISTS},
corpus AS (
    SELECT *, regexp_replace(body, '<[^>]+>', '', 'g') AS body_clean,
        title || ' ' || body_clean AS text, length(text)::INT AS text_length,
        year(creationdate)::INT AS year,
        CASE WHEN closeddate <> 'NA' THEN 'closed' ELSE 'open' END AS status,
        CASE WHEN score < 0 THEN 'negative' WHEN score = 0 THEN 'zero'
            WHEN score <= 10 THEN 'low' ELSE 'high' END AS score_bucket
    FROM {questions_table} JOIN tag_lists USING (id) WHERE {COMPLETENESS_PREDICATE}
)"""


CORPUS = build_corpus_ctes("questions")


def rounded_ratio_sql(total: str, count: str, places: int = 2) -> str:
    """Return SQL for a ratio of integers, rounded half away from zero using exact arithmetic."""
    scale_factor = 10**places
    return (
        f"(sign({total}) * ((abs({total}) * {2 * scale_factor} + {count}) // nullif(2 * {count}, 0)))"
        f"::DOUBLE / {scale_factor}"
    )


MEAN_SCORE = rounded_ratio_sql("sum(score)", "count(score)")


def score_range_sql(score: str) -> str:
    """Return SQL that maps a non-negative score to its regression bucket."""
    return f"""CASE WHEN {score} = 0 THEN '0' WHEN {score} <= 5 THEN '1-5'
        WHEN {score} <= 20 THEN '6-20' WHEN {score} <= 100 THEN '21-100' ELSE '100+' END"""
