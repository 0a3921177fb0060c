"""DuckDB SQL equivalents of the ``publishing`` queries."""

from askmill.plans import exploration_sql
from askmill.plans.corpus_sql import CORPUS
from askmill.plans.updates_sql import CURRENT_CORPUS
from askmill.settings import TRACKED_TAGS

_FILES = (
    (
        "score_distribution",
        "score_bucket,count",
        "position",
        "score_bucket AS label, count",
    ),
    ("top_tags", "Tag,count", "count DESC, tag NULLS FIRST", "tag AS label, count"),
    (
        "avg_score_by_tag",
        "Tag,avg_score,num_questions",
        "num_questions DESC, tag NULLS FIRST",
        "tag AS label, num_questions AS count, avg_score",
    ),
    ("length_vs_score", "text_length,Score", "id", "text_length, score"),
    ("questions_per_year", "year,count", "year NULLS FIRST", "year, count"),
    (
        "top_tags_over_time",
        "tag,year,count",
        f"list_position({list(TRACKED_TAGS)}, tag), year NULLS FIRST",
        "tag AS label, year, count",
    ),
    (
        "closed_vs_open",
        "status,count,avg_score",
        "status",
        "status AS label, count, avg_score",
    ),
)

_RECORDS = " UNION ALL BY NAME ".join(
    f"""SELECT '{name}' AS name, '{header}' AS header, {fields},
        row_number() OVER (ORDER BY {order_by})::INT AS row_no
    FROM ({getattr(exploration_sql, f"{name.upper()}_SQL")})"""
    for name, header, order_by, fields in _FILES
)

PUBLISH_DASHBOARD_FILES_SQL = f"""
SELECT name, header, row_no, label, year, count, avg_score, text_length, score FROM ({_RECORDS})
"""

PUBLISH_LIVE_CORPUS_SQL = f"""
SELECT id,
    CASE WHEN a.text IS NULL THEN 'added' WHEN b.text IS NULL THEN 'removed'
        WHEN row(a.owneruserid, a.creationdate, a.closeddate, a.score, a.title, a.body)
            IS DISTINCT FROM
            row(b.owneruserid, b.creationdate, b.closeddate, b.score, b.title, b.body)
        THEN 'changed' ELSE 'unchanged' END AS change,
    a.score AS score_before, b.score AS score_after,
    a.text_length AS text_length_before, b.text_length AS text_length_after
FROM (WITH {CORPUS} FROM corpus) a FULL JOIN (WITH {CURRENT_CORPUS} FROM corpus) b USING (id)
"""
