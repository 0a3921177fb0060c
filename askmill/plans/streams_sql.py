"""DuckDB SQL batch queries that reproduce the final results of the ``streams`` jobs."""

from askmill.plans.corpus_sql import CORPUS, MEAN_SCORE, TRACKED_LIST
from askmill.plans.exploration_sql import TOP_TAGS_SQL
from askmill.plans.ingest_sql import COLLECT_TAGS_SQL
from askmill.plans.text_sql import CLASSIFIER_COUNTS
from askmill.plans.updates_sql import CURRENT_CORPUS

STREAM_CLEAN_QUESTIONS_SQL = f"""
WITH {CORPUS} SELECT id, creationdate, score, text, text_length, tags_string FROM corpus
"""

STREAM_TAG_LISTS_SQL = COLLECT_TAGS_SQL

STREAM_TOP_TAGS_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, tag NULLS FIRST)::INT AS rank, *
FROM ({TOP_TAGS_SQL})
"""

STREAM_TAG_TRENDS_SQL = f"""
WITH {CORPUS}
SELECT tag, strftime(creationdate, '%Y-%m') AS month, count(*) AS count, {MEAN_SCORE} AS avg_score
FROM corpus JOIN (SELECT DISTINCT id, tag FROM question_tags) USING (id)
WHERE tag IN {TRACKED_LIST} AND creationdate IS NOT NULL GROUP BY tag, month
"""

STREAM_CLOSED_VS_OPEN_SQL = f"""
WITH {CURRENT_CORPUS}
SELECT status, count(*) AS count, {MEAN_SCORE} AS avg_score FROM corpus GROUP BY status
"""

STREAM_TERM_FREQUENCIES_SQL = f"WITH {CLASSIFIER_COUNTS} SELECT * FROM frequencies"
