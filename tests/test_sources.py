"""Test readers and writers for lossless round trips and handling of interrupted writes."""

import random
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from askmill.operators.cleaning import questions_clean
from askmill.plans import ingest
from askmill.sources import csv_files, exports, folders
from askmill.sources.corpus import read_corpus, write_corpus
from askmill.sources.key_ranges import build_key_range_filter, materialize_sorted_by_key
from askmill.sources.scratch import create_scratch_folder, temporary_table
from askmill.sources.stop_words import StopWords
from askmill.sources.tables import read_table, create_small_table
from askmill.sources.versioned import VersionedTable
from tests.forums import NOON, csv_record, make_question
from tests.support import (
    assert_same_table,
    make_forum_table,
    session_settings,
    sorted_rows,
)


def generate_csv_edge_case_strings(count):
    """Generate random strings from characters that need special handling in CSV."""
    rng = random.Random(3)
    fragments = [*'"",, \\\n\r\t\0\ufeff\uffff#é😀a', "\r\n", "NA", "null", "\\N"]
    return ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(count)]


def write_csv(path: Path, header, records, line_ending="\n"):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(
        "".join(line + line_ending for line in [",".join(header), *records]).encode()
    )


def test_question_records_round_trip_through_csv(spark, tmp_path):
    fields = generate_csv_edge_case_strings(4002)
    rows = [make_question(n, 1, *fields[n : n + 3]) for n in range(4000)]
    records = [(n, "q.csv", csv_record(*row)) for n, row in enumerate(rows)]
    records_df = make_forum_table(spark, "question_csv", records)
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        csv_files.write_record_files(
            records_df, csv_files.QUESTION_HEADER, str(tmp_path / "q")
        )

    assert len(list(tmp_path.glob("q/part-*"))) > 1
    expected = [tuple(None if value == "" else value for value in row) for row in rows]
    questions = csv_files.read_questions(
        spark, str(tmp_path / "q"), csv_files.RECORD_END
    )
    assert sorted_rows(questions) == expected


@pytest.mark.parametrize("split_bytes", [997, 2**27])
def test_read_questions_is_independent_of_split_size(spark, tmp_path, split_bytes):
    fields = generate_csv_edge_case_strings(402)
    rows = [make_question(n, 1, *fields[n : n + 3]) for n in range(400)]
    rows[7] = make_question(7, body='1,"looks like",a record\n\n' * 700)
    write_csv(
        tmp_path / "q.csv",
        csv_files.QUESTION_HEADER,
        [csv_record(*row) for row in rows],
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        actual = sorted_rows(csv_files.read_questions(spark, str(tmp_path / "q.csv")))
    assert actual == [
        tuple(None if value == "" else value for value in row) for row in rows
    ]


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    row = make_question(1, title="a,b", closed="NA")
    header = [
        "\ufeffBODY",
        "title",
        '"Score"',
        "Views",
        "ClosedDate",
        "CreationDate",
        " Id",
    ]
    write_csv(tmp_path / "q/a.csv", csv_files.QUESTION_HEADER, [csv_record(*row)])
    write_csv(
        tmp_path / "q/b.csv", header, [csv_record("body", "a,b", 1, 7, "NA", NOON, 2)]
    )
    write_csv(tmp_path / "t.csv", ["tag", "id"], ["b,1", "a,1"])
    questions = csv_files.read_questions(spark, str(tmp_path / "q"))
    assert sorted_rows(questions) == [row, (2, None, *row[2:])]
    tags = csv_files.read_tags(spark, str(tmp_path / "t.csv"))
    assert sorted_rows(tags) == [(1, 1, "b"), (1, 2, "a")]


def test_missing_column_and_unclosed_quote_raise_descriptive_errors(spark, tmp_path):
    # Both files are intentionally malformed.
    write_csv(tmp_path / "short one.csv", csv_files.QUESTION_HEADER[:3], ["1,2,3"])
    write_csv(
        tmp_path / "open.csv", csv_files.QUESTION_HEADER, ['1,2,,NA,3,title,"body']
    )
    with pytest.raises(ValueError, match="short one.csv has no column ClosedDate"):
        csv_files.read_questions(spark, str(tmp_path))
    with pytest.raises(ValueError, match="open.csv has a quote that is never closed"):
        csv_files.read_questions(spark, str(tmp_path / "open.csv"))


def test_reads_files_with_crlf_line_endings(spark, tmp_path):
    row = make_question(1, title="two\nlines")
    write_csv(
        tmp_path / "q.csv", csv_files.QUESTION_HEADER, [csv_record(*row)] * 2, "\r\n"
    )
    write_csv(tmp_path / "t.csv", csv_files.TAG_HEADER, ["1,b", "1,a"], "\r\n")
    assert (
        sorted_rows(csv_files.read_questions(spark, str(tmp_path / "q.csv")))
        == [row] * 2
    )
    tags = csv_files.read_tags(spark, str(tmp_path / "t.csv"))
    assert sorted_rows(tags) == [(1, 1, "b"), (1, 2, "a")]


@pytest.mark.parametrize("split_bytes", [300, 2**27])
def test_tag_positions_follow_filename_and_line_order_for_any_split_size(
    spark, tmp_path, split_bytes
):
    rng = random.Random(5)
    tags_by_id = {}
    for name in sorted(
        ["a b.csv", "a!.csv", "a+.csv", "a%.csv", "B.csv", "a{.csv", "az.csv"]
    ):
        rows = [
            (rng.choice([1, 1, rng.randrange(30)]), f"t{rng.random()}")
            for _ in range(60)
        ]
        write_csv(
            tmp_path / name, csv_files.TAG_HEADER, [csv_record(*row) for row in rows]
        )
        for id, tag in rows:
            tags_by_id.setdefault(id, []).append(tag)

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        actual = sorted_rows(csv_files.read_tags(spark, str(tmp_path)))
    assert actual == [
        (id, position, tag)
        for id in sorted(tags_by_id)
        for position, tag in enumerate(tags_by_id[id], 1)
    ]


@pytest.mark.parametrize(
    "read", [csv_files.read_questions, csv_files.read_tags, ingest.ingest_csv_corpus]
)
def test_missing_input_error_includes_path(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError, match="nowhere.* does not exist"):
        read(spark, str(tmp_path / "nowhere"))


def test_export_preserves_values_and_overwrites_previous_export(spark, tmp_path):
    words = [None, "", "nan", "first", *generate_csv_edge_case_strings(3000)]
    timestamps = [
        None,
        NOON,
        datetime(2021, 3, 14, 2, 30, 0, 123_456),
        datetime(1500, 2, 28),
    ]
    rows = [
        (word, n, timestamps[n % 4], n / 7 * 1e-12, words[-n])
        for n, word in enumerate(words)
    ]
    schema = "first string, n int, at timestamp_ntz, x double, `c#` string"
    df = create_small_table(spark, [*rows, (None,) * 5], schema).repartition(3)
    for _ in range(2):
        exported_tables = exports.export_tables(spark, {"words": df}, str(tmp_path))
    assert_same_table(exported_tables["words"], df)
    counts = exports.export_row_counts(spark, str(tmp_path), ["words"])
    assert counts.collect() == [("words", len(rows) + 1)]


def test_export_does_not_overwrite_unrelated_paths(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="not an earlier output"):
            exports.export_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_single_file_export_is_plain_csv(spark, tmp_path):
    df = create_small_table(
        spark, [("a,b", 1), ("", 2), (None, 3)], "tag string, n int"
    )
    exports.export_table(df, str(tmp_path / "out"), single_file=True)
    (part_file,) = tmp_path.glob("out/part-*")
    assert part_file.read_text() == 'tag,n\n"a,b",1\n"",2\n,3\n'


def test_manifest_confirms_only_complete_exports_by_exact_name(spark, tmp_path):
    empty_df = create_small_table(spark, [], "tag string")
    exports.export_tables(
        spark, {"top_tags_over_time": empty_df, "cut": empty_df}, str(tmp_path)
    )
    (tmp_path / "cut.csv" / "_SUCCESS").unlink()

    expected = ["cut", "top_tags", "top_tags_over_time"]
    assert sorted_rows(exports.export_manifest(spark, str(tmp_path), expected)) == [
        ("cut", "MISSING", None),
        ("top_tags", "MISSING", None),
        ("top_tags_over_time", "CONFIRMED", len("tag\n")),
    ]
    with pytest.raises(FileNotFoundError, match="cut, top_tags$"):
        exports.verify_exports(spark, str(tmp_path), expected)


def test_read_corpus_requires_success_marker(spark, tmp_path):
    tags = make_forum_table(
        spark, "question_tags", [(1, 2, "a"), (1, 1, "b"), (1, 2, "a")]
    )
    path = str(tmp_path / "corpus")
    write_corpus(
        questions_clean(make_forum_table(spark, "questions", [make_question(1)]), tags),
        path,
    )
    assert read_corpus(spark, path, ["id", "tag_list"]).collect() == [
        (1, ["b", "a", "a"])
    ]

    Path(path, "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError, match="No complete corpus"):
        read_corpus(spark, path)


def test_versioned_table_upserts_match_dict_updates(spark, tmp_path):
    schema = "key string, value int"
    table = VersionedTable(spark, str(tmp_path), schema, ["key"], max_change_sets=2)
    rng, expected_states = random.Random(2), [{}]
    for version in range(7):
        changes = {key: version for key in rng.sample([None, "", "a", "b", "c"], 2)}
        table.upsert(version, create_small_table(spark, changes.items(), schema))
        expected_states.append(expected_states[-1] | changes)

    assert len(list(tmp_path.glob("*-snapshot"))) == 2
    for version, expected in enumerate(expected_states):
        rows = table.read(before=version).collect()
        assert dict(rows) == expected and len(rows) == len(expected)
    lookup_keys = create_small_table(spark, [(None,), ("z",)], "key string")
    assert table.lookup(lookup_keys).collect() == [(None, expected_states[-1][None])]


def test_small_change_sets_are_compacted_and_expire_keeps_unmanaged_directories(
    spark, tmp_path
):
    schema = "key bigint, value bigint"
    table = VersionedTable(spark, str(tmp_path), schema, ["key"], max_change_sets=1)
    table.publish(1, spark.range(50_000).selectExpr("id AS key", "hash(id) AS value"))
    for version in (2, 3, 4):
        table.upsert(
            version, create_small_table(spark, [(0, version), (version, 0)], schema)
        )
    unmanaged_dir = tmp_path / f"{0:012d}-snapshot"
    unmanaged_dir.mkdir()

    assert table.expire() == [str(unmanaged_dir)]
    names = sorted(
        path.name.lstrip("0") for path in tmp_path.iterdir() if path != unmanaged_dir
    )
    assert unmanaged_dir.exists() and names == ["1-snapshot", "3-merged", "4-changes"]
    lookup_keys = create_small_table(spark, [(0,), (2,), (4,)], "key bigint")
    assert sorted_rows(table.lookup(lookup_keys)) == [(0, 4), (2, 0), (4, 0)]
    assert table.read().count() == 50_000


def test_key_range_filter_prunes_scan_for_small_batch(spark):
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        sorted_df = materialize_sorted_by_key(
            spark.range(80_000).repartition(4), "id", "test"
        )
        filtered_df = sorted_df.filter(
            build_key_range_filter(
                create_small_table(spark, [(5,), (79_000,)], "id bigint"), "id"
            )
        )
        assert sorted(filtered_df.collect()) == [(5,), (79_000,)]
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 30_000


def test_incomplete_version_is_ignored_until_rewritten(spark, tmp_path):
    schema = "key int, value string"
    table = VersionedTable(spark, str(tmp_path), schema, ["key"])
    table.publish(0, create_small_table(spark, [(1, "old")], schema))
    table.upsert(1, create_small_table(spark, [(1, "lost"), (2, "lost")], schema))
    next(tmp_path.glob("*1-changes/_SUCCESS")).unlink()
    assert (table.latest_version(), table.read().collect()) == (0, [(1, "old")])

    table.upsert(1, create_small_table(spark, [(1, "new")], schema))
    assert (table.latest_version(), table.read().collect()) == (1, [(1, "new")])


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    first_dir = create_scratch_folder(spark, "test")
    second_dir = create_scratch_folder(spark, "test")
    assert first_dir != second_dir and first_dir.startswith(checkpoint_dir)


def test_temporary_table_is_deleted_on_context_exit(spark):
    with temporary_table(spark.range(3), "test") as df:
        assert df.count() == 3
        files = df.inputFiles()
    assert files and not any(folders.exists(spark, file) for file in files)


def session_without_checkpoints(spark, master, warehouse_dir):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    conf = SimpleNamespace(get={"spark.sql.warehouse.dir": str(warehouse_dir)}.get)
    return SimpleNamespace(
        conf=conf, sparkContext=spark_context, _jvm=spark._jvm, _jsc=spark._jsc
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_shared_storage_on_cluster(spark, tmp_path, master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            session_without_checkpoints(spark, master, tmp_path), "test"
        )


def test_scratch_folder_falls_back_to_warehouse_dir_in_local_mode(spark, tmp_path):
    scratch_dir = create_scratch_folder(
        session_without_checkpoints(spark, "local[2]", tmp_path), "test"
    )
    assert Path(scratch_dir).parent == tmp_path / "scratch"


def test_default_stop_words_match_sample_dataset(spark, sample_dir):
    sample_stop_words = StopWords.from_table(
        read_table(spark, sample_dir, "stop_words")
    )
    for name in ("english", "domain", "topic"):
        assert set(getattr(StopWords.default(), name)) == set(
            getattr(sample_stop_words, name)
        )
