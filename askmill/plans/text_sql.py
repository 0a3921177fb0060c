"""DuckDB SQL equivalents of the ``text`` queries, except those needing MurmurHash3 or sketches."""

from askmill.plans.corpus_sql import CLASS_LIST, CLASS_TABLE, CORPUS

# DuckDB lowercases per character, so apply the Unicode rules for İ and final Σ explicitly.
_LOWER_TEXT = r"""lower(regexp_replace(
    replace(text, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'
))"""

_TOKENS = rf"""{CORPUS},
spaced AS (
    SELECT id, rtrim(regexp_replace({_LOWER_TEXT}, '[\t-\r]', ' ', 'g'), ' ') AS line FROM corpus
),
tokens AS (
    SELECT id, generate_subscripts(pieces, 1)::INT - 1 AS pos, unnest(pieces) AS token
    FROM (SELECT id, string_split(line, ' ') AS pieces FROM spaced WHERE line <> '')
)"""


def _not_stop_word_sql(*word_lists: str) -> str:
    names = ", ".join(f"'{name}'" for name in word_lists)
    return f"token NOT IN (SELECT lower(word) FROM stop_words WHERE word_list IN ({names}))"


def _counts(vocab_size: int, min_df: int, *word_lists: str) -> str:
    """Build the ``terms``, ``frequencies``, ``vocabulary`` and in-vocabulary ``counts`` CTEs."""
    return f"""{_TOKENS},
terms AS (
    SELECT id, token AS term, count(*)::INT AS count
    FROM tokens WHERE {_not_stop_word_sql(*word_lists)} GROUP BY ALL
),
frequencies AS (
    SELECT term, count(*) AS doc_count, sum(count)::BIGINT AS total_count,
        ln(((SELECT count(*) FROM corpus) + 1) / (count(*) + 1)) AS idf
    FROM terms GROUP BY term HAVING doc_count >= {min_df}
),
vocabulary AS (
    SELECT row_number() OVER (ORDER BY total_count DESC, term)::INT - 1 AS term_index, *
    FROM frequencies QUALIFY term_index < {vocab_size}
),
counts AS (SELECT * FROM terms JOIN vocabulary USING (term))"""


CLASSIFIER_COUNTS = _counts(32768, 3, "english")
TOPIC_COUNTS = _counts(5000, 10, "english", "domain", "topic")

TOKENIZE_QUESTIONS_SQL = f"WITH {_TOKENS} SELECT * FROM tokens"

REMOVE_STOP_WORDS_SQL = f"""
WITH {_TOKENS},
judged AS (
    SELECT *, {_not_stop_word_sql("english")} AS for_classifier,
        {_not_stop_word_sql("english", "domain")} AS for_regression,
        {_not_stop_word_sql("english", "domain", "topic")} AS for_topics
    FROM tokens
)
SELECT id, count(token)::INT AS n_tokens, count(*) FILTER (for_classifier)::INT AS n_classifier,
    count(*) FILTER (for_regression)::INT AS n_regression,
    count(*) FILTER (for_topics)::INT AS n_topic,
    coalesce(string_agg(token, ' ' ORDER BY pos) FILTER (for_topics), '') AS topic_text
FROM corpus LEFT JOIN judged USING (id) GROUP BY id
"""

BUILD_VOCABULARY_SQL = f"""
WITH {CLASSIFIER_COUNTS} SELECT term_index, term, total_count, doc_count FROM vocabulary
"""

TOPIC_CORPUS_SQL = f"WITH {TOPIC_COUNTS} SELECT id, term_index, term, count FROM counts"

TF_IDF_SQL = f"""
WITH {CLASSIFIER_COUNTS} SELECT id, term, count AS tf, count * idf AS weight FROM counts
"""

DISTINCTIVE_TERMS_SQL = f"""
WITH {CLASSIFIER_COUNTS},
members AS (
    SELECT id, primary_tag, count(*) OVER (PARTITION BY primary_tag) AS size,
        greatest(count(*) OVER () - size, 1) AS others
    FROM corpus WHERE primary_tag IN {CLASS_LIST}
),
found AS (
    SELECT primary_tag, term, size, others, count(*) AS doc_count,
        sum(count(*)) OVER (PARTITION BY term) - count(*) AS elsewhere
    FROM members JOIN terms USING (id) GROUP BY primary_tag, term, size, others
)
SELECT primary_tag, row_number() OVER (
        PARTITION BY primary_tag ORDER BY doc_count * others - elsewhere * size DESC, term
    )::INT AS rank,
    term, doc_count, doc_count / size AS class_share, elsewhere / others AS other_share
FROM found WHERE doc_count >= 3 QUALIFY rank <= 20
"""

CLASS_VOCABULARY_OVERLAP_SQL = f"""
WITH {CLASSIFIER_COUNTS}, {CLASS_TABLE},
profiles AS (
    SELECT primary_tag AS class, term, sum(count * idf) AS weight
    FROM counts JOIN corpus USING (id) WHERE primary_tag IN {CLASS_LIST}
    GROUP BY ALL HAVING weight > 0
),
norms AS (
    SELECT class, sqrt(sum(weight * weight)) AS norm
    FROM classes LEFT JOIN profiles USING (class) GROUP BY class
),
products AS (
    SELECT a.class AS tag_a, b.class AS tag_b, count(*) AS n, sum(a.weight * b.weight) AS dot
    FROM profiles a JOIN profiles b USING (term) GROUP BY ALL
)
SELECT a.class AS tag_a, b.class AS tag_b, coalesce(n, 0) AS shared_terms,
    coalesce(dot, 0) / (a.norm * b.norm) AS cosine
FROM norms a JOIN norms b ON a.class < b.class
LEFT JOIN products p ON p.tag_a = a.class AND p.tag_b = b.class
"""

TERM_SCORE_CORRELATION_SQL = f"""
WITH {_TOKENS},
scored AS (SELECT id, ln(1.0 + score) AS y FROM corpus WHERE score >= 0),
overall AS (
    SELECT count(*) AS n, sum(y) AS sy, sum(y * y) AS syy, min(y) < max(y) AS varies FROM scored
),
containing AS (
    SELECT token AS term, count(*) AS d, sum(y) AS sxy
    FROM (SELECT DISTINCT id, token FROM tokens WHERE {_not_stop_word_sql("english", "domain")})
    JOIN scored USING (id) GROUP BY token HAVING d >= 10
)
SELECT term, d AS doc_count, sxy / d AS mean_log_score, CASE WHEN varies AND d < n
    THEN (n * sxy - d * sy) / sqrt((n * d - d * d) * (n * syy - sy * sy)) END AS correlation
FROM containing, overall
"""
