"""Test that published outputs are plain, portable files and interrupted publishes are recoverable."""

import pyarrow.parquet as pq
import pytest

from askmill.operators.cleaning import questions_clean
from askmill.operators.updates import corpus_changes, merge_into_corpus
from askmill.plans import exploration, publishing
from askmill.sources import folders
from askmill.sources.corpus import CORPUS_COLUMNS, write_corpus
from tests.forums import make_question, update
from tests.support import make_forum_table, read_csv_export, sorted_rows


def test_dashboard_publish_writes_plain_csv_files_idempotently(
    spark, odd_dir, tmp_path
):
    def publish_and_read():
        publishing.publish_dashboard_files(spark, odd_dir, str(tmp_path))
        return {
            path.stem: path.read_text() for path in tmp_path.glob("dashboard/*.csv")
        }

    file_contents = publish_and_read()
    headers = {
        name: tuple(text.split("\n")[0].split(","))
        for name, text in file_contents.items()
    }
    assert (
        headers == publishing.DASHBOARD_HEADERS and publish_and_read() == file_contents
    )


def test_live_corpus_is_plain_parquet_without_superseded_data(spark, odd_dir, tmp_path):
    changes = publishing.publish_live_corpus(spark, odd_dir, str(tmp_path)).collect()
    current_ids = sorted(row.id for row in changes if row.change != "removed")
    published_table = pq.read_table(tmp_path / "published_corpus")
    assert published_table.column_names == CORPUS_COLUMNS
    assert sorted(published_table["id"].to_pylist()) == current_ids

    assert len(list(tmp_path.glob("questions_clean.parquet/_updates/*"))) == 1
    assert not list(tmp_path.glob("*superseded*"))
    assert {path.stem for path in tmp_path.glob("*.csv")} == set(exploration.EXPORTS)
    question_count = sum(
        int(row["count"]) for row in read_csv_export(tmp_path, "closed_vs_open")
    )
    assert question_count == len(current_ids)

    rerun_changes = publishing.publish_live_corpus(spark, odd_dir, str(tmp_path))
    assert sorted_rows(rerun_changes.select("id", "change")) == [
        (id, "unchanged") for id in current_ids
    ]


@pytest.mark.parametrize("stop_at", ["published", "published.next"])
def test_publish_recovers_from_failure_during_directory_swap(
    spark, tmp_path, monkeypatch, stop_at
):
    corpus_path = str(tmp_path / "corpus")
    publish_dir = str(tmp_path / "published")
    tags = make_forum_table(
        spark, "question_tags", [(id, 1, "a") for id in range(1, 5)]
    )
    questions = make_forum_table(
        spark, "questions", [make_question(1), make_question(2), make_question(3)]
    )
    write_corpus(questions_clean(questions, tags), corpus_path)
    publishing.publish_corpus(spark, corpus_path, publish_dir)
    updates = [
        update(1, 1, 1),
        update(2, 1, 2, score=9),
        update(3, 1, 3, body=None),
        update(4, 1, 4),
    ]
    merge_into_corpus(
        spark, corpus_path, make_forum_table(spark, "question_updates", updates), tags
    )

    def move_or_fail(spark, source, target, original_move=folders.move):
        if source.endswith(stop_at):
            raise OSError("made-up failure")
        original_move(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(folders, "move", move_or_fail)
        publishing.publish_corpus(spark, corpus_path, publish_dir)

    def publish():
        changes = publishing.publish_corpus(spark, corpus_path, publish_dir)
        return [change for _, change in sorted_rows(changes.select("id", "change"))]

    assert publish() == ["unchanged", "changed", "removed", "added"]
    assert publish() == ["unchanged"] * 3


def test_corpus_changes_detects_single_character_body_edits(spark):
    tags = make_forum_table(spark, "question_tags", [(id, 1, "a") for id in range(3)])

    def make_corpus(*bodies):
        rows = [make_question(id, body=body) for id, body in enumerate(bodies)]
        return questions_clean(make_forum_table(spark, "questions", rows), tags)

    changes = corpus_changes(
        make_corpus("same", "<b>x", "café"), make_corpus("same", "<i>x", "cafÉ")
    )
    expected = [(0, "unchanged"), (1, "changed"), (2, "changed")]
    assert sorted_rows(changes.select("id", "change")) == expected


def test_updates_are_deduplicated_sorted_and_zstd_compressed(spark, tmp_path):
    corpus_path = str(tmp_path / "corpus")
    tags = make_forum_table(
        spark, "question_tags", [(id, 1, "a") for id in range(1, 4)]
    )
    write_corpus(
        questions_clean(make_forum_table(spark, "questions", [make_question(1)]), tags),
        corpus_path,
    )
    batches = [
        [update(1, 1, 3, score=3), update(2, 1, 2, score=2)],
        [update(3, 2, 2, score=9)],
    ]
    for updates in batches:
        merge_into_corpus(
            spark,
            corpus_path,
            make_forum_table(spark, "question_updates", updates),
            tags,
        )
    publishing.publish_corpus(spark, corpus_path, str(tmp_path / "published"))

    part_files = [
        pq.ParquetFile(part)
        for part in sorted(tmp_path.glob("corpus/_updates/*/part-*"))
    ]
    rows = [
        (row["id"], row["score"])
        for part in part_files
        for row in part.read().to_pylist()
    ]
    assert rows == [(2, 9), (3, 3)]
    assert {
        part.metadata.row_group(0).column(0).compression for part in part_files
    } == {"ZSTD"}
