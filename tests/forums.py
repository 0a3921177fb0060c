"""Small forum datasets for tests. All posts, accounts and malformed records are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from askmill.settings import CLASSES
from askmill.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

NOON = datetime(2021, 4, 21, 12)

EDGE_CASE_TEXTS = (
    "",
    " \t\r\n",
    "<p></p>",
    "a<br>b &lt;x&gt; 1 < 2 > 0 <> <unclosed <again",
    '<a href="x"\n rel="y">Say, "hi"</a>\\ \\" ""',
    "  CRLF\r\nand\x0bmore\x0c  The the, ",
    "no\u00a0break İSTANBUL ÌX ΟΔΟΣ cafe\u0301 語 😀 \uffee",
    "NA",
    "null",
)
EDGE_CASE_TAGS = (
    None,
    "",
    " java",
    "Java",
    "java-ee",
    "null",
    "nan",
    "NA",
    "a,b",
    "😀",
    "\uffee",
)
EDGE_CASE_TIMESTAMPS = (
    None,
    datetime(2019, 12, 31, 23, 59, 59, 999_999),
    datetime(2020, 1, 1),
    datetime(2021, 3, 14, 2, 30),  # Falls in a DST gap in the session time zone
    NOON,
)
EDGE_CASE_SCORES = (None, -(2**31), -1, 0, 1, 5, 6, 10, 11, 20, 21, 100, 101, 2**31 - 1)
CLOSED_DATES = (None, "NA", "NA", "", "na", "2021-04-21T05:06:18Z")


def arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the schema of the named forum table."""
    fields = (field.split() for field in SCHEMAS[name].split(","))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_forum(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all forum tables as Parquet and return the folder path. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_question(
    id, score=1, title="title", body="body", closed=None, owner=1, created=NOON
) -> tuple:
    """Build a row for the questions table."""
    return (id, owner, created, closed, score, title, body)


def update(update_id: int, hours: int, *args, **kwargs) -> tuple:
    """Build an update row from :func:`make_question` arguments, dated ``hours`` after noon."""
    return (update_id, NOON + timedelta(hours=hours), *make_question(*args, **kwargs))


def csv_record(*fields: object) -> str:
    """Format a CSV record with minimal quoting."""

    def format_field(field: object) -> str:
        if isinstance(field, datetime):
            return f"{field:%Y-%m-%dT%H:%M:%SZ}"
        text = "" if field is None else str(field)
        return '"' + text.replace('"', '""') + '"' if set(text) & set(',"\n') else text

    return ",".join(map(format_field, fields))


def _make_edge_case_question(rng: random.Random, id: int, subject: str) -> tuple:
    words = [f"{subject}{n}" for n in range(4)] + [
        "the",
        "use",
        "data",
        "",
        "shared",
        "Café",
    ]
    body = (
        "<p>"
        + " ".join(rng.choices(words, k=25))
        + "</p>\n"
        + rng.choice(EDGE_CASE_TEXTS)
    )
    return make_question(
        id,
        score=rng.choice(EDGE_CASE_SCORES),
        title=rng.choice(
            [f"About {subject} everywhere"] * 15 + [None, *EDGE_CASE_TEXTS]
        ),
        body=rng.choice([body] * 30 + [None, *EDGE_CASE_TEXTS]),
        closed=rng.choice(CLOSED_DATES),
        owner=rng.choice([None, 1, 1, 1, 2, 3]),
        created=rng.choice(
            [
                *EDGE_CASE_TIMESTAMPS,
                *(NOON + timedelta(hours=7 * 3**n) for n in range(9)),
            ]
        ),
    )


def _make_csv_tables(
    rng: random.Random, questions: list[tuple], tags: list[tuple]
) -> dict:
    question_records = [csv_record(*row) for row in questions + questions[:5]] + [
        "1,NA,2021-02-30T00:00:00Z,NA,n/a,unreadable score,body",
        "2,7,2021-04-21T24:00:00Z,,2147483648,score too large,body,surplus,fields",
        'NA,7,yesterday,"",+3,no id,body',
        '3,7,2021-04-21T05:06:18Z,NA,"",empty score,body',
        "4,7",
        "5,7,,\uffff,1,title,body",
    ]
    tag_records = [csv_record(id, tag) for id, _, tag in tags] + [
        "NA,python",
        "9223372036854775808,php",
        "1",
        '1,""',
        "2,java,surplus",
    ]

    def assign_files(records: list[str]) -> list[tuple]:
        file_names = ("a.csv", "a.csv.1", "B 100%.csv", "_é.csv", "")
        return [
            (7 * n - 50, rng.choice(file_names), record)
            for n, record in enumerate(records)
        ]

    return {
        "question_csv": assign_files(question_records),
        "tag_csv": assign_files(tag_records),
    }


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build forum tables that cover edge cases.

    Includes nulls, blanks, duplicates, ties, orphans, extreme values, hot keys and an empty class.
    """
    rng = random.Random(7)
    questions = [
        make_question(-1, title="", body=" <b></b>\n"),
        make_question(-2),
        make_question(2**40),
    ]
    tags = [
        (-1, 1, "python"),
        (-2, 1, None),
        (2**40, 5, "java"),
        (999_999, 1, "orphan"),
    ]
    for id in range(1, 241):
        subject = rng.choice(["javascript"] * 3 + list(CLASSES[:-1]))
        questions.append(_make_edge_case_question(rng, id, subject))
        first_tag = rng.choice([subject] * 8 + [None, ""])
        tag_list = [
            first_tag,
            *rng.choices([*EDGE_CASE_TAGS, *CLASSES[:5]], k=rng.randrange(4)),
        ]
        if rng.random() < 0.95:
            tags += [
                (id, 2 * position + 1, tag) for position, tag in enumerate(tag_list)
            ]
    tags += [(2**40, 7, "php")] * 300 + rng.sample(tags, 20)

    # Build a chain of tags in which each co-occurs most often with the next.
    id = 1_000
    for link in range(6):
        for _ in range(link + 2):
            id += 1
            questions.append(make_question(id))
            tags += [(id, 1, f"link{link}"), (id, 2, f"link{link + 1}")]

    answers = [
        (
            id,
            1,
            rng.choice(EDGE_CASE_TIMESTAMPS),
            rng.choice([2**40, 888_888, rng.randrange(240), rng.randrange(240)]),
            rng.choice(EDGE_CASE_SCORES),
            rng.choice([None, *EDGE_CASE_TEXTS]),
        )
        for id in range(200)
    ]
    updates = [
        (
            update_id,
            NOON + timedelta(hours=rng.randrange(3)),
            *_make_edge_case_question(
                rng, rng.choice([2**40, 999_999, 777_777, *range(1, 30)]), "python"
            ),
        )
        for update_id in range(120)
    ]
    tables = {
        "questions": questions,
        "question_tags": tags,
        "answers": answers + answers[:30],
        "question_updates": updates + updates[:20],
        "stop_words": [
            ("the", "english"),
            ("the", "topic"),
            ("use", "domain"),
            ("data", "topic"),
        ],
        "pages": [(n, None, html) for n, html in enumerate([None, *EDGE_CASE_TEXTS])],
        **_make_csv_tables(rng, questions, tags),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
