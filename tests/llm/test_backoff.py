"""Test stupid-backoff scores against the reference SQL and the recursive definition."""

import math
import random
from collections import Counter

import pytest

from proportia.llm import jobs_sql
from proportia.llm.backoff import score_documents
from proportia.llm.jobs import backoff_scores
from proportia.llm.words import split_words
from tests.helpers import assert_matches_sql, assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    documents,
    with_clashing_columns,
)


def count_ngrams(text: str | None, order: int) -> Counter:
    words = tuple(split_words((text or "").encode()))
    ends = range(1, len(words) + 1)
    return Counter(
        words[end - n : end] for end in ends for n in range(min(order, end) + 1)
    )


def log_score(text: str | None, counts: Counter, order: int) -> float:
    def score_ngram(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (counts[ngram] + 1) / (counts[()] + 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score_ngram(ngram[1:])
        )

    words = tuple(split_words((text or "").encode()))
    ends = range(1, len(words) + 1)
    return math.fsum(
        math.log(score_ngram(words[max(0, end - order) : end])) for end in ends
    )


def generate_random_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        " ".join(rng.choices("aaaaabbcdefg", k=rng.randrange(40))) for _ in range(count)
    ]


def test_backoff_scores_match_reference_sql(spark, small_data):
    assert_matches_sql(
        backoff_scores(spark, small_data), small_data, jobs_sql.BACKOFF_SCORES
    )


@pytest.mark.parametrize("order", [1, 4])
def test_scores_use_leave_one_out_counts(spark, order):
    texts = [*EDGE_CASE_TEXTS, *generate_random_texts(0, 80), "a b c d " * 30_000]
    pairs = [
        *enumerate(texts),
        (None, "a b c"),
        (-1, "said twice over"),
        (-1, "said twice over"),
    ]
    total_counts = sum((count_ngrams(text, order) for _, text in pairs), Counter())
    docs_df = with_clashing_columns(make_documents_df(spark, pairs))
    assert_rows(
        score_documents(docs_df, order=order, block_bytes=20_000).select(
            "doc_id", "log_score"
        ),
        [
            (i, log_score(text, total_counts - count_ngrams(text, order), order))
            for i, text in pairs
        ],
    )


@pytest.mark.parametrize("known", [generate_random_texts(1, 30), []])
def test_scores_against_reference_corpus(spark, known):
    texts = [*generate_random_texts(2, 20), "words never counted"]
    counts = sum((count_ngrams(text, 3) for text in known), Counter())
    result_df = score_documents(documents(spark, texts), documents(spark, known))
    expected = [
        (doc_id, log_score(text, counts, 3)) for doc_id, text in enumerate(texts)
    ]
    assert_rows(result_df.select("doc_id", "log_score"), expected)


def test_handles_null_text_and_empty_input(spark):
    assert_rows(score_documents(documents(spark, [None])), [(0, 0, 0, 0, 0.0, None)])
    assert not score_documents(documents(spark, [])).collect()
