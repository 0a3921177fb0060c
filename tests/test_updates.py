"""Test question upserts with late-arriving, duplicate and interrupted updates."""

import pytest

from askmill.operators.cleaning import questions_clean
from askmill.operators.tag_statistics import tag_uses
from askmill.operators.updates import ScoreTotals, merge_into_corpus
from askmill.sources.corpus import read_corpus, write_corpus
from tests.forums import make_question, update
from tests.support import make_forum_table, sorted_rows, stop_after_write

QUESTIONS = [
    make_question(1, score=1),
    make_question(2, score=2),
    make_question(3, score=None),
]
TAGS = [(1, 1, "a"), (1, 1, "a"), (2, 1, None), (3, 1, "a"), (4, 1, "new")]

# Updates the score of question 1 (the higher update id breaks the tie), invalidates 2 with a null
# body, fills in the missing score of 3, and inserts 4 and an untagged 5.
RECENT_UPDATES = [
    update(11, 5, 1, score=10),
    update(10, 5, 1, score=99),
    update(12, 5, 2, body=None),
    update(13, 5, 3, score=4),
    update(14, 5, 4, score=7),
    update(15, 5, 5),
]
LATE_UPDATES = [update(20, 1, 1, score=-50), update(21, 1, 2, score=-50)]


@pytest.fixture
def tags(spark):
    return make_forum_table(spark, "question_tags", TAGS)


@pytest.fixture
def questions(spark):
    return make_forum_table(spark, "questions", QUESTIONS)


def test_merge_is_atomic_and_ignores_late_and_duplicate_updates(
    spark, questions, tags, tmp_path
):
    path = str(tmp_path / "corpus")
    write_corpus(questions_clean(questions, tags), path)

    def read_stored_rows():
        return sorted_rows(read_corpus(spark, path, ["id", "update_id", "score"]))

    def merge(rows):
        merge_into_corpus(
            spark, path, make_forum_table(spark, "question_updates", rows), tags
        )

    merge(RECENT_UPDATES)
    next(tmp_path.glob("corpus/_updates/*/_SUCCESS")).unlink()
    assert read_stored_rows() == [(1, None, 1), (2, None, 2)]
    for rows in (RECENT_UPDATES, LATE_UPDATES, RECENT_UPDATES + RECENT_UPDATES):
        merge(rows)
        assert read_stored_rows() == [(1, 11, 10), (3, 13, 4), (4, 14, 7)]

    merge([update(5, 9, 2, score=8)])
    assert read_stored_rows() == [(1, 11, 10), (2, 5, 8), (3, 13, 4), (4, 14, 7)]


def test_score_totals_recover_from_a_failure_between_writes(
    spark, questions, tags, tmp_path
):
    totals = ScoreTotals(str(tmp_path), "tag", tag_uses(tags))
    with pytest.raises(FileNotFoundError, match="start them first"):
        totals.read()
    totals.start(questions)
    with stop_after_write("totals"):
        totals.apply(make_forum_table(spark, "question_updates", RECENT_UPDATES))
    assert sorted_rows(totals.read()) == [(None, 1, 2.0), ("a", 2, 1.0)]

    for rows in (RECENT_UPDATES, LATE_UPDATES + RECENT_UPDATES):
        totals.start(questions)
        totals.apply(make_forum_table(spark, "question_updates", rows))
        assert sorted_rows(totals.read()) == [
            (None, 0, None),
            ("a", 3, 8.0),
            ("new", 1, 7.0),
        ]
