"""DuckDB SQL equivalents of the ``ingest`` queries."""

from askmill.plans.corpus_sql import COMPLETENESS_PREDICATE, CORPUS, TAG_LISTS
from askmill.sources.csv_files import QUESTION_HEADER, TAG_HEADER

# Parse a CSV record into a list of unquoted fields. Empty fields become null.
_FIELDS = """list_transform(
    regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda x: nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
)"""


def _parse_integer_sql(field: str, dtype: str = "BIGINT") -> str:
    return f"CASE WHEN {field} SIMILAR TO '[+-]?[0-9]+' THEN try_cast({field} AS {dtype}) END"


def _parse_timestamp_sql(field: str) -> str:
    parsed = f"try_strptime({field}, '%Y-%m-%dT%H:%M:%SZ')"
    return f"CASE WHEN strftime({parsed}, '%Y-%m-%dT%H:%M:%SZ') = {field} THEN {parsed} END"


_CSV_QUESTIONS = f"""
delivered_questions AS (
    SELECT {_parse_integer_sql("f[1]")} AS id, {_parse_integer_sql("f[2]")} AS owneruserid,
        {_parse_timestamp_sql("f[3]")} AS creationdate, f[4] AS closeddate, {_parse_integer_sql("f[5]", "INT")} AS score,
        f[6] AS title, f[7] AS body, f[5] AS score_field
    FROM (SELECT {_FIELDS} AS f FROM question_csv)
)"""

_CSV_TAGS = f"""
delivered_tags AS (
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY file_name, record_no)::INT AS tag_pos,
        f[2] AS tag
    FROM (SELECT *, {_parse_integer_sql("f[1]")} AS id FROM (SELECT *, {_FIELDS} AS f FROM tag_csv))
    WHERE id IS NOT NULL
)"""

READ_QUESTION_FILES_SQL = f"""
WITH {_CSV_QUESTIONS} SELECT * EXCLUDE (score_field) FROM delivered_questions
"""

READ_TAG_FILES_SQL = f"WITH {_CSV_TAGS} SELECT * FROM delivered_tags"

INGEST_CSV_CORPUS_SQL = f"""
WITH {_CSV_QUESTIONS}, {_CSV_TAGS},
lists AS (
    SELECT id, coalesce(string_agg(tag, ' ' ORDER BY tag_pos), '') AS tags_string
    FROM delivered_tags GROUP BY id
)
SELECT id, owneruserid, creationdate, closeddate, score, title, body,
    regexp_replace(body, '<[^>]+>', '', 'g') AS body_clean, title || ' ' || body_clean AS text,
    length(text)::INT AS text_length, tags_string
FROM delivered_questions JOIN lists USING (id)
WHERE title IS NOT NULL AND body IS NOT NULL AND score_field IS NOT NULL
"""

INFER_CSV_SCHEMA_SQL = f"""
WITH headers(source, names) AS (
    VALUES ('question_csv', {list(QUESTION_HEADER)}), ('tag_csv', {list(TAG_HEADER)})
),
named AS (
    SELECT source, unnest(names) AS column_name, generate_subscripts(names, 1) AS i FROM headers
),
records AS (
    SELECT 'question_csv' AS source, {_FIELDS} AS f FROM question_csv
    UNION ALL SELECT 'tag_csv', {_FIELDS} FROM tag_csv
),
counts AS (
    SELECT source, column_name, count(f) - count(f[i]) AS n_null, count(f[i]) AS filled,
        count({_parse_integer_sql("f[i]", "INT")}) AS n_small, count({_parse_integer_sql("f[i]")}) AS n_integer,
        count({_parse_timestamp_sql("f[i]")}) AS n_timestamp
    FROM named LEFT JOIN records USING (source) GROUP BY source, column_name
)
SELECT source, column_name, n_null, n_integer, n_timestamp,
    filled - n_integer - n_timestamp AS n_other,
    CASE filled WHEN 0 THEN 'string' WHEN n_small THEN 'int' WHEN n_integer THEN 'bigint'
        WHEN n_timestamp THEN 'timestamp' ELSE 'string' END AS inferred_type
FROM counts
"""

QUESTIONS_CLEAN_SQL = f"""
WITH {CORPUS}
SELECT id, owneruserid, creationdate, closeddate, score, title, body, body_clean, text,
    text_length, tags_string
FROM corpus
"""

CLEANING_FUNNEL_SQL = f"""
WITH {CORPUS}
SELECT (SELECT count(*) FROM questions) AS questions_loaded,
    (SELECT count(*) FROM question_tags) AS tags_loaded,
    (SELECT count(*) FROM questions WHERE NOT ({COMPLETENESS_PREDICATE})) AS dropped_for_nulls,
    (SELECT count(*) FROM questions WHERE {COMPLETENESS_PREDICATE}) AS after_cleaning,
    (SELECT count(*) FROM corpus) AS after_tag_join,
    (SELECT count(*) FROM question_tags ANTI JOIN questions USING (id)) AS orphan_tag_rows
"""

REJECTED_QUESTIONS_SQL = f"""
WITH {CORPUS}
SELECT id, CASE WHEN title IS NULL THEN 'null_title' WHEN body IS NULL THEN 'null_body'
    WHEN score IS NULL THEN 'null_score' ELSE 'untagged' END AS reason
FROM questions ANTI JOIN corpus USING (id)
"""

COLLECT_TAGS_SQL = f"WITH {TAG_LISTS} SELECT * FROM tag_lists"

STRIP_PAGE_HTML_SQL = """
SELECT page_id, regexp_replace(html, '<[^>]+>', '', 'g') AS text, length(text)::INT AS text_length
FROM pages
"""

ANSWERS_CLEAN_SQL = f"""
WITH {CORPUS},
clean AS (
    SELECT DISTINCT id, parentid, creationdate, score,
        regexp_replace(body, '<[^>]+>', '', 'g') AS text, length(text)::INT AS text_length
    FROM answers WHERE body IS NOT NULL AND score IS NOT NULL
)
SELECT clean.*, primary_tag FROM clean JOIN corpus ON corpus.id = parentid
"""

QUESTION_METADATA_SQL = f"""
WITH {CORPUS}
SELECT id, score, text_length, year, status, score_bucket, primary_tag, tag_count FROM corpus
"""

EXPORT_TAG_QUESTION_PAIRS_SQL = f"""
WITH {CORPUS}
SELECT id, tag_pos, tag, creationdate, score, title FROM question_tags JOIN corpus USING (id)
"""
