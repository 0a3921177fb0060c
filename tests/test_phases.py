"""Test job ordering, resuming a pipeline run, and the CLI."""

import logging
import threading
from functools import partial
from pathlib import Path

import numpy as np
import pytest

from askmill import cli
from askmill.models.classifier import class_examples
from askmill.models.regressor import score_examples
from askmill.operators.sampling import get_test_split, train_test_split
from askmill.plans import phases, reporting
from askmill.plans.export_orders import SMALL_EXPORTS
from askmill.plans.forum import Forum
from askmill.sources.csv_files import QUESTION_HEADER, TAG_HEADER
from tests import brute_force, forums
from tests.support import read_csv_export

FIRST_TWO_JOBS = ["questions_clean", "run_exploration"]


def get_start_id_by_job(forum):
    return {
        row.job: row.written_by_start for row in phases.output_manifest(forum).collect()
    }


@pytest.fixture(scope="module", params=["odd_dir", "empty_dir"])
def finished(spark, request, tmp_path_factory):
    """Run the full pipeline and return its data directory, output directory and manifest."""
    data_dir = request.getfixturevalue(request.param)
    output_dir = str(tmp_path_factory.mktemp("run"))
    return (
        data_dir,
        output_dir,
        phases.run_all_phases(spark, data_dir, output_dir).collect(),
    )


def test_manifest_confirms_all_outputs_across_two_runs(finished):
    data_dir, output_dir, manifest = finished
    assert len({row.name for row in manifest}) == len(manifest) == 19
    for name, job, status, start_id, row_count in manifest:
        assert (status, start_id) == ("CONFIRMED", 1 if job in FIRST_TWO_JOBS else 2)
        expected_rows = (
            brute_force.corpus(data_dir)
            if name == job
            else read_csv_export(output_dir, name)
        )
        assert row_count == len(expected_rows)


def test_each_small_export_is_a_single_sorted_file(finished):
    _, output_dir, _ = finished
    for export_dir in Path(output_dir).glob("*.csv"):
        assert (
            export_dir.stem not in SMALL_EXPORTS
            or len(list(export_dir.glob("part-*"))) == 1
        )
    k_values = [int(row["k"]) for row in read_csv_export(output_dir, "lda_k_selection")]
    assert k_values in ([5, 8, 10, 12], [])


def test_report_tables_match_source_exports(spark, finished):
    data_dir, output_dir, _ = finished
    for name, _, _, row_count in reporting.run_report(
        spark, data_dir, output_dir
    ).collect():
        assert row_count == len(read_csv_export(f"{output_dir}/report", name))

    def read_column(name, field):
        return [float(row[field]) for row in read_csv_export(output_dir, name)]

    test_count = len(read_csv_export(output_dir, "classification_results"))
    assert sum(read_column("report/confusion_grid", "count")) == test_count
    assert read_column("report/tag_volume_ranking", "count") == sorted(
        read_column("top_tags", "count")[:20]
    )
    topic_sizes = sorted(read_column("topic_distribution", "count"))
    assert read_column("report/topic_size_ranking", "count") == topic_sizes
    assert sorted(read_column("report/topic_summary", "count")) == topic_sizes
    assert set(read_column("report/topic_word_matrix", "weight")) <= {
        0,
        *read_column("lda_topics", "weight"),
    }
    for ranking, source, field in (
        ("tag_score_ranking", "avg_score_by_tag", "avg_score"),
        ("class_accuracy_ranking", "per_class_accuracy", "accuracy"),
        ("word_importance_ranking", "feature_importances", "importance"),
    ):
        assert read_column(f"report/{ranking}", field) == sorted(
            read_column(source, field)[:20]
        )
    if test_count:
        points = [
            read_column("length_vs_score", field) for field in ("text_length", "score")
        ]
        correlation = pytest.approx(np.corrcoef(points)[0, 1])
        assert read_column("report/scatter_correlation", "correlation") == [correlation]
        log_scores = [
            read_column("regression_predictions", field)
            for field in ("log_score", "prediction")
        ]
        assert read_column("report/prediction_range", "min_value") == [
            np.min(log_scores)
        ]
        assert read_column("report/prediction_range", "max_value") == [
            np.max(log_scores)
        ]
        assert read_column("report/topic_headline", "total_documents") == [
            sum(topic_sizes)
        ]


def test_restart_reruns_only_incomplete_or_stale_jobs(
    spark, odd_dir, tmp_path, monkeypatch
):
    forum = Forum(spark, odd_dir, str(tmp_path))

    def failing_job(forum, sample):
        raise OSError("made-up failure")

    monkeypatch.setitem(
        phases.JOBS, "run_classification", phases.Job(failing_job, ("unwritten",))
    )
    assert cli.main(["--input", odd_dir, "--output", str(tmp_path)]) == 1
    part_files = set(tmp_path.glob("*/part-*"))
    phases.run_jobs(forum, FIRST_TWO_JOBS)
    assert set(tmp_path.glob("*/part-*")) == part_files
    assert list(map(get_start_id_by_job(forum).get, phases.JOBS)) == [
        1,
        1,
        None,
        None,
        None,
    ]

    (tmp_path / "top_tags.csv" / "_SUCCESS").unlink()
    phases.run_jobs(forum, FIRST_TWO_JOBS)
    assert list(map(get_start_id_by_job(forum).get, FIRST_TWO_JOBS)) == [1, 3]

    phases.run_jobs(forum, ["questions_clean"], redo=True)
    assert list(map(get_start_id_by_job(forum).get, FIRST_TWO_JOBS)) == [4, None]


@pytest.mark.parametrize("job", list(phases.JOBS)[1:])
def test_downstream_jobs_fail_without_corpus(spark, odd_dir, tmp_path, caplog, job):
    assert cli.main(["--input", odd_dir, "--output", str(tmp_path), "--job", job]) == 1
    assert "No complete corpus" in caplog.text


def test_cli_runs_on_csv_input_with_sampling(spark, tmp_path, caplog):
    tables = forums.make_edge_case_tables()
    for name, header, table in (
        ("Questions.csv", QUESTION_HEADER, "question_csv"),
        ("Tags.csv", TAG_HEADER, "tag_csv"),
    ):
        lines = [",".join(header), *(record for _, _, record in sorted(tables[table]))]
        (tmp_path / name).write_bytes("\n".join(lines).encode())

    output_dir = tmp_path / "output"
    with caplog.at_level(logging.INFO, "askmill"):
        assert (
            cli.main(
                [
                    "--input",
                    str(tmp_path),
                    "--output",
                    str(output_dir),
                    "--sample",
                    "90",
                ]
            )
            == 0
        )
    assert caplog.text.count("status=CONFIRMED") == 19
    assert "after_tag_join=" in caplog.text and "measure=log_score" in caplog.text

    corpus = Forum(spark, str(tmp_path), str(output_dir)).stored_corpus()
    assigned_count = sum(
        int(row["count"]) for row in read_csv_export(output_dir, "topic_distribution")
    )
    assert assigned_count == corpus.count() > 90
    for name, examples in (
        ("classification_results", class_examples(corpus)),
        ("regression_predictions", train_test_split(score_examples(corpus))),
    ):
        assert (
            len(read_csv_export(output_dir, name)) == get_test_split(examples).count()
        )


def test_report_runs_jobs_between_corpus_and_topics_concurrently(
    spark, tmp_path, monkeypatch
):
    barrier = threading.Barrier(3, timeout=20)
    completed_jobs = []
    first_job, *concurrent_jobs, last_job = phases.JOBS

    def run_stub_job(name, forum, sample):
        if name in concurrent_jobs:
            barrier.wait()
        completed_jobs.append(name)

    for name in phases.JOBS:
        monkeypatch.setitem(
            phases.JOBS, name, phases.Job(partial(run_stub_job, name), ())
        )
    monkeypatch.setattr(reporting, "export_report", lambda forum: None)
    reporting.run_report(spark, str(tmp_path), str(tmp_path / "output"))
    assert (completed_jobs[0], sorted(completed_jobs[1:-1]), completed_jobs[-1]) == (
        first_job,
        sorted(concurrent_jobs),
        last_job,
    )
