"""DuckDB SQL equivalents of the ``updates`` queries, each written as a full recomputation."""

from askmill.plans.corpus_sql import (
    COMPLETENESS_PREDICATE,
    MEAN_SCORE,
    build_corpus_ctes,
)

CURRENT_CORPUS = f"""
states AS (
    FROM (FROM questions UNION ALL BY NAME FROM question_updates)
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY updated_at DESC NULLS LAST, update_id DESC
    ) = 1
), {build_corpus_ctes("states")}"""

MERGE_QUESTION_UPDATES_SQL = f"""
WITH {CURRENT_CORPUS}
SELECT id, update_id, score, closeddate, text, text_length, tags_string FROM corpus
"""

REFRESH_TAG_SCORES_SQL = f"""
WITH {CURRENT_CORPUS}, earlier AS (SELECT id FROM questions WHERE {COMPLETENESS_PREDICATE})
SELECT tag, count(earlier.id) AS num_before, count(corpus.id) AS num_questions,
    {MEAN_SCORE} AS avg_score
FROM question_tags t LEFT JOIN earlier ON earlier.id = t.id LEFT JOIN corpus ON corpus.id = t.id
GROUP BY tag HAVING num_before > 0 OR num_questions > 0
"""
