"""DuckDB SQL reference queries for ``examples``."""

from askmill.plans.corpus_sql import CLASS_LIST, CORPUS, score_range_sql


def _uniform_hash_sql(salt: str) -> str:
    return f"('0x' || md5('42:{salt}:' || id)[1:13])::BIGINT / pow(16, 13)"


CLASS_DISTRIBUTION_SQL = f"""
WITH {CORPUS}
SELECT primary_tag, count(*) AS count, least(1, 10000 / count(*)) AS fraction,
    row_number() OVER (ORDER BY count(*) DESC, primary_tag)::INT AS position
FROM corpus WHERE primary_tag IN {CLASS_LIST} GROUP BY primary_tag
"""

INDEX_LABELS_SQL = f"""
WITH {CORPUS},
sized AS (
    SELECT id, primary_tag, count(*) OVER (PARTITION BY primary_tag) AS n
    FROM corpus WHERE primary_tag IS NOT NULL
)
SELECT id, primary_tag, (dense_rank() OVER (ORDER BY n DESC, primary_tag) - 1)::DOUBLE AS label,
    primary_tag AS decoded_tag
FROM sized
"""

STRATIFIED_SAMPLE_SQL = f"""
WITH {CORPUS}
SELECT per_class, id, primary_tag FROM corpus, (VALUES (10000), (110)) sizes(per_class)
WHERE primary_tag IN {CLASS_LIST}
QUALIFY {_uniform_hash_sql("stratified")} < per_class / count(*) OVER (PARTITION BY per_class, primary_tag)
"""

CAPPED_SAMPLE_SQL = f"""
WITH {CORPUS}
SELECT cap, id, score FROM corpus, (VALUES (100000), (500)) caps(cap)
QUALIFY row_number() OVER (PARTITION BY cap ORDER BY {_uniform_hash_sql("capped")}, id) <= cap
"""

TRAIN_TEST_SPLIT_SQL = f"""
WITH {CORPUS}
SELECT id, year, CASE WHEN {_uniform_hash_sql("split")} < 0.8 THEN 'train' ELSE 'test' END AS split FROM corpus
"""

REGRESSION_TARGETS_SQL = f"""
WITH {CORPUS}
SELECT id, score::DOUBLE AS actual_score, ln(1.0 + score) AS log_score,
    {score_range_sql("score")} AS score_bucket
FROM corpus WHERE score >= 0
"""

QUESTION_HISTORY_FEATURES_SQL = f"""
WITH {CORPUS}
SELECT id,
    CASE WHEN owneruserid IS NOT NULL THEN count(*) OVER by_owner END AS owner_prior_questions,
    CASE WHEN owneruserid IS NOT NULL THEN coalesce(sum(score) OVER by_owner, 0)::BIGINT END
        AS owner_prior_score,
    CASE WHEN primary_tag IS NOT NULL THEN count(*) OVER by_tag END AS tag_prior_questions,
    year, hour(creationdate)::INT AS hour, isodow(creationdate)::INT AS weekday
FROM corpus WHERE creationdate IS NOT NULL
WINDOW
    by_owner AS (
        PARTITION BY owneruserid ORDER BY creationdate RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
    ),
    by_tag AS (
        PARTITION BY primary_tag ORDER BY creationdate RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
    )
"""
