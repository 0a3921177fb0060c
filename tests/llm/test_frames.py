"""Test that joins back to the documents return the same rows with broadcast and shuffle joins."""

import pytest

from askmill.llm import frames
from askmill.llm.surrogates import replace_personal_data
from askmill.sources.tables import create_small_table
from tests.llm.corpora import documents
from tests.support import session_settings, sorted_rows


@pytest.mark.parametrize("bound", [0, 2**20])
def test_broadcasts_only_below_size_threshold(spark, monkeypatch, capsys, bound):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", bound)
    # The email address and the key are synthetic.
    docs = documents(
        spark, [(1, "jo@example.com"), (2, "plain"), (None, "jo@example.com")]
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        filtered_df = frames.exclude_doc_ids(
            docs, create_small_table(spark, [(1,)], "doc_id bigint")
        )
        replaced_df = replace_personal_data(docs, b"made-up key")
        for df in (filtered_df, replaced_df):
            df.explain()
            assert ("BroadcastHashJoin" in capsys.readouterr().out) == (bound > 0)
        assert sorted_rows(filtered_df.select("doc_id", "text")) == [(2, "plain")]
        assert sorted_rows(replaced_df.select("doc_id", "n_entities")) == [
            (None, 1),
            (1, 1),
            (2, 0),
        ]
