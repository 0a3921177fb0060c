"""DuckDB SQL equivalents of the ``tags`` queries."""

from askmill.plans.corpus_sql import CORPUS, MEAN_SCORE
from askmill.plans.exploration_sql import AVG_SCORE_BY_TAG_SQL

_TAGGED = f"""{CORPUS},
tagged AS (
    SELECT DISTINCT id, tag, year FROM question_tags JOIN corpus USING (id) WHERE tag IS NOT NULL
),
sizes AS (SELECT tag, count(*) AS n FROM tagged GROUP BY tag),
pairs AS (
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS together, sa.n AS count_a, sb.n AS count_b
    FROM tagged a JOIN tagged b ON a.id = b.id AND a.tag < b.tag
    JOIN sizes sa ON sa.tag = a.tag JOIN sizes sb ON sb.tag = b.tag GROUP BY ALL
)"""

TAG_SCORE_LEADERBOARD_SQL = f"""
SELECT row_number() OVER (ORDER BY avg_score, tag NULLS FIRST)::INT AS position, *
FROM (FROM ({AVG_SCORE_BY_TAG_SQL}) ORDER BY num_questions DESC, tag NULLS FIRST LIMIT 20)
"""

QUESTIONS_WITH_TAG_SQL = f"""
WITH {CORPUS}
SELECT id, title, score, creationdate, min(tag_pos) AS first_pos
FROM corpus JOIN question_tags USING (id) WHERE tag = 'java' GROUP BY ALL
"""

TAG_GROWTH_SQL = f"""
WITH {_TAGGED},
yearly AS (SELECT year, tag, count(*) AS n FROM tagged WHERE year IS NOT NULL GROUP BY ALL)
SELECT y.year, row_number() OVER (PARTITION BY y.year ORDER BY y.n DESC, y.tag)::INT AS rank,
    y.tag, y.n AS count, y.n / (SELECT count(*) FROM corpus c WHERE c.year = y.year) AS share,
    coalesce(p.n, 0) AS previous_count, y.n / p.n - 1 AS growth
FROM yearly y LEFT JOIN yearly p ON p.tag = y.tag AND p.year = y.year - 1 QUALIFY rank <= 10
"""

ANSWER_STATS_BY_TAG_SQL = f"""
WITH {_TAGGED}
SELECT tag, count(DISTINCT tagged.id) AS num_questions, count(DISTINCT parentid) AS num_answered,
    count(a.id) AS num_answers, {MEAN_SCORE} AS avg_answer_score
FROM tagged LEFT JOIN (SELECT DISTINCT * FROM answers) a ON parentid = tagged.id GROUP BY tag
"""

TAG_COOCCURRENCE_SQL = f"""
WITH {_TAGGED} SELECT *, together / (count_a + count_b - together) AS jaccard FROM pairs
"""

TAG_FAMILIES_SQL = f"""
WITH RECURSIVE {_TAGGED},
strong AS (SELECT * FROM pairs WHERE together >= 2 AND 2 * together > least(count_a, count_b)),
links(a, b) AS (SELECT tag_a, tag_b FROM strong UNION ALL SELECT tag_b, tag_a FROM strong),
reach(tag, relative) AS (
    SELECT tag, tag FROM sizes UNION SELECT tag, b FROM reach JOIN links ON a = relative
)
SELECT own.tag, own.n AS num_questions, first(kin.tag ORDER BY kin.n DESC, kin.tag) AS family,
    count(*) AS family_size
FROM reach JOIN sizes own ON own.tag = reach.tag JOIN sizes kin ON kin.tag = relative
GROUP BY own.tag, own.n
"""
