"""Tests for line, paragraph and passage deduplication."""

import random

from pyspark.sql.functions import col, lit, when

from proportia.llm.jobs import repeated_spans
from proportia.llm.repeats import RepeatRule, remove_repeats
from tests.helpers import read_table_records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    documents,
    generate_text,
    with_clashing_columns,
)

LINES_ONLY_RULE = RepeatRule(passage_words=0)


def assert_spans_match_removed_text(row, original: str) -> None:
    removed_offsets = {
        offset for span in row.removed_spans for offset in range(span.start, span.end)
    }
    assert row.text == "".join(
        c for offset, c in enumerate(original) if offset not in removed_offsets
    )
    assert row.removed_chars == len(removed_offsets)


def test_line_deduplication_matches_sequential_reference(spark, as_if_large):
    rng = random.Random(0)
    pool = (
        [generate_text(n, rng.randint(1, 8), "fr") for n in range(60)]
        + [generate_text("hot", 6)] * 30
        + [""]
    )
    formatters = [
        str,
        str.upper,
        " {} \r".format,
        lambda line: line.replace(" ", " \t"),
    ]
    texts = [
        "\n".join(rng.choice(formatters)(x) for x in rng.choices(pool, k=6))
        for _ in range(80)
    ]
    texts = [*EDGE_CASE_TEXTS, *texts, *EDGE_CASE_TEXTS]
    seen = set()
    expected = {}
    for doc_id, text in enumerate(texts):
        expected[doc_id] = text and ""
        lines = (text or "").split("\n")
        for line in [line + "\n" for line in lines[:-1]] + lines[-1:]:
            normalized = " ".join(line.casefold().split())
            if line and (len(normalized) < 20 or normalized not in seen):
                expected[doc_id] += line
            seen.add(normalized)
    assert (
        collect_by_doc_id(
            remove_repeats(documents(spark, texts), LINES_ONLY_RULE), "text"
        )
        == expected
    )


def test_duplicate_inline_passage_is_kept_only_in_earliest_document(spark):
    texts = {}
    for doc_id in range(40):
        passage = generate_text(f"passage {doc_id // 2}", 39 + doc_id // 2)
        texts[doc_id] = (
            f"{generate_text(doc_id, 25)} {passage} {generate_text(-doc_id - 1, 25)}"
        )
    texts[50] = (
        generate_text("long", 50_000)
        + " "
        + generate_text("long", 200).replace(" ", "\n")
    )
    actual = collect_by_doc_id(remove_repeats(documents(spark, texts)))
    for doc_id, text in texts.items():
        assert_spans_match_removed_text(actual[doc_id], text)
        word_count = len(actual[doc_id].text.split())
        if doc_id == 50:
            assert 50_000 <= word_count < 50_020
        elif doc_id % 2:
            assert 50 <= word_count < 70
            assert actual[doc_id].text.startswith(generate_text(doc_id, 25))
            assert actual[doc_id].text.endswith(generate_text(-doc_id - 1, 25))
        else:
            assert actual[doc_id].text == text


def test_no_long_passage_remains_duplicated_across_sample_documents(spark, medium_data):
    actual = collect_by_doc_id(repeated_spans(spark, medium_data))
    doc_id_by_ngram_hash = {}
    for row in read_table_records(medium_data, "documents"):
        assert_spans_match_removed_text(actual[row["doc_id"]], row["text"])
        words = tuple(actual[row["doc_id"]].text.split())
        for start in range(len(words) - 49):
            first_doc_id = doc_id_by_ngram_hash.setdefault(
                hash(words[start : start + 50]), row["doc_id"]
            )
            assert first_doc_id == row["doc_id"]
    assert 0.3 < sum(not row.has_repeats for row in actual.values()) / len(actual) < 0.9


def test_paragraph_deduplication_with_custom_rank(spark):
    shared_paragraph = f"{generate_text(0, 4)}\n{generate_text(1, 4)}"
    docs_df = documents(
        spark,
        [
            f"{shared_paragraph}\n\nend",
            f"{generate_text(0, 4)}\n\n{shared_paragraph}",
            shared_paragraph,
        ],
    )
    rank = when(col("doc_id") > 0, 1)
    actual = collect_by_doc_id(
        remove_repeats(docs_df, RepeatRule("paragraph"), rank), "text"
    )
    assert actual == {
        0: "end",
        1: f"{generate_text(0, 4)}\n\n{shared_paragraph}",
        2: "",
    }


def test_null_and_duplicate_ids_extra_columns_and_empty_input(spark):
    line = generate_text(0, 9)
    docs_df = with_clashing_columns(
        make_documents_df(spark, [(n, line) for n in (None, 1, 1, 2)])
    )
    result_df = remove_repeats(docs_df.withColumn("removed_chars", lit("stale")))
    assert result_df.columns == [*docs_df.columns, "removed_spans", "removed_chars"]
    assert collect_by_doc_id(result_df, "text") == {1: line, 2: ""}
    assert not remove_repeats(documents(spark, [])).collect()
