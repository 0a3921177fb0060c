"""DuckDB SQL reference queries for ``exploration``."""

from askmill.plans.corpus_sql import CORPUS, MEAN_SCORE, TRACKED_LIST

SCORE_DISTRIBUTION_SQL = f"""
WITH {CORPUS}
SELECT score_bucket, count(*) AS count, row_number() OVER (ORDER BY min(score))::INT AS position
FROM corpus GROUP BY score_bucket
"""

TOP_TAGS_SQL = """
SELECT tag, count(*) AS count FROM question_tags
GROUP BY tag ORDER BY count DESC, tag NULLS FIRST LIMIT 50
"""

AVG_SCORE_BY_TAG_SQL = f"""
WITH {CORPUS}
SELECT tag, {MEAN_SCORE} AS avg_score, count(*) AS num_questions
FROM question_tags JOIN corpus USING (id)
GROUP BY tag ORDER BY num_questions DESC, tag NULLS FIRST LIMIT 50
"""

LENGTH_VS_SCORE_SQL = f"""
WITH {CORPUS} SELECT id, text_length, score FROM corpus ORDER BY id LIMIT 10000
"""

QUESTIONS_PER_YEAR_SQL = (
    f"WITH {CORPUS} SELECT year, count(*) AS count FROM corpus GROUP BY year"
)

TOP_TAGS_OVER_TIME_SQL = f"""
WITH {CORPUS}
SELECT tag, year, count(DISTINCT id) AS count
FROM question_tags JOIN corpus USING (id) WHERE tag IN {TRACKED_LIST} GROUP BY tag, year
"""

CLOSED_VS_OPEN_SQL = f"""
WITH {CORPUS}
SELECT status, count(*) AS count, {MEAN_SCORE} AS avg_score FROM corpus GROUP BY status
"""

RUN_EXPLORATION_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS name, 'CONFIRMED' AS status, count(*) AS row_count,
        coalesce(sum({column}), 0)::BIGINT AS total FROM ({statement})"""
    for name, column, statement in (
        ("score_distribution", "count", SCORE_DISTRIBUTION_SQL),
        ("top_tags", "count", TOP_TAGS_SQL),
        ("avg_score_by_tag", "num_questions", AVG_SCORE_BY_TAG_SQL),
        ("length_vs_score", "text_length", LENGTH_VS_SCORE_SQL),
        ("questions_per_year", "count", QUESTIONS_PER_YEAR_SQL),
        ("top_tags_over_time", "count", TOP_TAGS_OVER_TIME_SQL),
        ("closed_vs_open", "count", CLOSED_VS_OPEN_SQL),
    )
)

TAG_YEAR_DASHBOARD_SQL = f"""
WITH {CORPUS}
SELECT ['tag_year', 'tag', 'year', 'all'][1 + grouping(primary_tag, year)] AS level, primary_tag,
    year, count(*) AS count, count(*) FILTER (status = 'closed') AS closed_count,
    {MEAN_SCORE} AS avg_score
FROM corpus GROUP BY CUBE (primary_tag, year) HAVING count(*) > 0
"""

DESCRIBE_NUMERIC_SQL = f"WITH {CORPUS} " + " UNION ALL ".join(
    f"""SELECT '{measure}' AS measure, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS stddev,
        min(x) AS min, max(x) AS max FROM (SELECT ({value})::DOUBLE AS x FROM corpus)"""
    for measure, value in (
        ("score", "score"),
        ("text_length", "text_length"),
        ("log_score", "CASE WHEN score >= 0 THEN ln(1.0 + score) END"),
    )
)

CONDITIONAL_COUNTS_SQL = f"""
WITH {CORPUS}
SELECT count(*) FILTER (score < 0) AS n_negative, count(*) FILTER (score = 0) AS n_zero,
    count(*) FILTER (score BETWEEN 1 AND 10) AS n_low, count(*) FILTER (score > 10) AS n_high,
    count(*) FILTER (status = 'closed') AS n_closed, count(*) FILTER (status = 'open') AS n_open
FROM corpus
"""

LENGTH_SCORE_CORRELATION_SQL = f"""
WITH {CORPUS}
SELECT count(*) AS n, nullif(corr(text_length, score), 'NaN'::DOUBLE) AS correlation,
    CASE WHEN abs(correlation) > 0.5 THEN 'Strong' WHEN abs(correlation) > 0.3 THEN 'Moderate'
        ELSE 'Weak' END || ' correlation' AS interpretation
FROM corpus
"""

LENGTH_SCORE_DENSITY_SQL = f"""
WITH {CORPUS}
SELECT pow(2, floor(log2(text_length)))::INT AS length_from, score_bucket, count(*) AS count,
    count(*) / sum(count(*)) OVER (PARTITION BY length_from) AS share
FROM corpus GROUP BY length_from, score_bucket
"""
