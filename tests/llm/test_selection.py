"""Test that filtering by ID returns the same rows with broadcast and shuffled hash joins."""

import pytest

from tests.builders import frame
from tests.comparison import sorted_rows
from tests.llm.corpus import make_documents_df, get_physical_plan
from tilltrace.llm import selection


@pytest.mark.parametrize(
    ("limit", "join"), [(100, "BroadcastHashJoin"), (1, "ShuffledHashJoin")]
)
def test_id_filters_use_hash_joins_to_avoid_sorting(spark, monkeypatch, limit, join):
    monkeypatch.setattr(selection, "MAX_BROADCAST_IDS", limit)
    documents_df = make_documents_df(
        spark, [(1, "a"), (1, "a"), (2, None), (None, "c")]
    )
    ids_df = frame(spark, "doc_id bigint", [(1,), (1,), (3,), (None,)])
    matched_df = selection.with_ids(documents_df, ids_df)
    unmatched_df = selection.without_ids(documents_df, ids_df)
    assert join in get_physical_plan(matched_df) and join in get_physical_plan(
        unmatched_df
    )
    assert sorted_rows(matched_df) == sorted_rows(
        make_documents_df(spark, [(1, "a"), (1, "a")])
    )
    assert sorted_rows(unmatched_df) == sorted_rows(
        make_documents_df(spark, [(2, None), (None, "c")])
    )
