"""Test deduplication by document ID, which runs before an operator."""

import pytest

from proportia.llm.corpus import deduplicate_by_id
from tests.helpers import measured_work, settings
from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "0"])
def test_keeps_minimum_text_per_id(spark, broadcast_bytes):
    pairs = [
        (1, "b"),
        (1, "a"),
        (2, "same"),
        (2, "same"),
        (3, None),
        (3, "c"),
        (4, "d"),
    ]
    pairs += [(None, "no id")] * 2
    docs_df = with_clashing_columns(make_documents_df(spark, pairs))
    with settings(spark, {"spark.proportia.broadcastBytes": broadcast_bytes}):
        deduplicated_df = deduplicate_by_id(docs_df)
        assert deduplicated_df.dtypes == docs_df.dtypes
        assert collect_by_doc_id(deduplicated_df, "text") == {
            1: "a",
            2: "same",
            3: None,
            4: "d",
        }


def test_single_duplicate_id_does_not_shuffle_other_texts(spark):
    texts = [generate_text(n, 500) for n in range(200)]
    docs_df = make_documents_df(spark, [*enumerate(texts), (0, texts[0])])
    with measured_work(spark) as metrics:
        assert collect_by_doc_id(deduplicate_by_id(docs_df), "text") == dict(
            enumerate(texts)
        )
    assert metrics.shuffled_bytes < sum(map(len, texts)) / 10
