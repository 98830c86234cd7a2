"""Test language identification. All hosts and pages are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import array

from proportia.llm import web
from proportia.llm.corpus import read_corpus
from proportia.llm.jobs import corpus_languages
from proportia.llm.language import (
    fit_text_model,
    identify_languages,
    is_accepted,
    filter_by_language,
)
from proportia.runtime import create_small_df
from tests.helpers import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_doc_id,
    make_documents_df,
    documents,
    generate_text,
    with_clashing_columns,
)

PAGES_SCHEMA = "doc_id bigint, text string, site string, declared string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(generate_text(n, 300, lang), lang) for lang in SYLLABLES for n in range(9)]
    rows += [(None, "it"), ("123", "nl"), ("text", None)]
    return fit_text_model(
        create_small_df(spark, rows, "text string, lang string"), rows_per_language=8
    )


def test_predicts_labels_of_holdout_documents(spark, medium_data):
    docs_df = read_corpus(spark, medium_data)
    holdout_df = docs_df.filter("doc_id % 2 = 1")
    result_df = identify_languages(
        holdout_df, fit_text_model(docs_df.filter("doc_id % 2 = 0")), "source"
    )
    labels = collect_by_doc_id(holdout_df, "lang")
    accepted = collect_by_doc_id(result_df.filter(is_accepted()), "lang")
    assert len(accepted.items() & labels.items()) >= 0.98 * len(labels)


def test_job_covers_documents_and_pages(spark, small_data):
    rows = corpus_languages(spark, small_data).collect()
    pages = [row for row in rows if row.doc_id is None]
    assert len({row.doc_id for row in rows} - {None}) == 200 and len(rows) == 250
    assert sum(row.lang == row.declared_lang for row in pages) >= 0.9 * 50


def test_falls_back_to_metadata_when_text_is_inconclusive(spark, model):
    rows = [
        (100 + n, generate_text(n, 30, "en"), f"site{n}.com", "en") for n in range(60)
    ]
    rows += [
        (200 + n, generate_text(n, 30, "fr"), "fr.news.com", None) for n in range(25)
    ]
    rows += [
        (300 + n, generate_text(n, 30, "de"), f"blog{n}.haus.com", "en")
        for n in range(25)
    ]
    cases = {
        (None, "unknown.com", None): "en",
        (None, "FR.news.com", None): "fr",
        ("", "new.haus.com", None): "de",
        ("42", "unknown.de", None): "de",
        (None, "unknown.com", "fr"): "fr",
        (None, "unknown.com", "xx"): "en",
        (generate_text(0, 30, "de"), "fr.news.com", "fr"): "de",
        ("совсем другой язык и другие буквы", "site1.com", None): "und",
    }
    pages_df = create_small_df(
        spark, rows + [(n, *case) for n, case in enumerate(cases)], PAGES_SCHEMA
    )
    results = collect_by_doc_id(
        identify_languages(with_clashing_columns(pages_df), model, "site", "declared")
    )
    assert [results[doc_id].lang for doc_id in range(len(cases))] == list(
        cases.values()
    )


def test_prior_is_smoothed_across_corpus_suffix_domain_and_host(
    spark, model, as_if_large
):
    lang_by_site = {
        "far.org": "en",
        "other.com": "de",
        "b.site.com": "fr",
        "a.site.com": "de",
    }
    rows = [
        (None, generate_text(site, 200, lang), site, None)
        for site, lang in lang_by_site.items()
    ]
    pages_df = create_small_df(
        spark, [*rows * 12, (9, None, "a.site.com", None)], PAGES_SCHEMA
    )
    corpus_counts, *level_counts = (
        12 * (np.array(model.languages) == lang) for lang in lang_by_site.values()
    )
    prior = (corpus_counts + 1) / (corpus_counts + 1).sum()
    for counts in level_counts:
        prior = (counts + 10 * prior) / 22
    result_df = identify_languages(pages_df, model, "site")
    assert result_df.count() == 49
    assert_rows(
        result_df.filter("doc_id = 9").select("lang", "confidence"),
        [("de", prior.max())],
    )


def test_filter_drops_rejected_and_relabels_accepted_documents(spark, model):
    pairs = [
        (-1, generate_text(1, 50)),
        (-2, generate_text(2, 90_000, "fr")),
        (-2, generate_text(2, 90_000, "fr")),
    ]
    pairs += [
        (None, generate_text(3, 50)),
        (-3, "12 34 !!"),
        (-4, "日本語のテキスト、句読点。"),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, [*pairs, *enumerate(EDGE_CASE_TEXTS)])
    )
    filtered_df = filter_by_language(docs_df, model, "source")
    assert filtered_df.columns == docs_df.columns
    assert collect_by_doc_id(filtered_df.filter("doc_id < 4"), "lang") == {
        -1: "en",
        -2: "fr",
    }


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = fit_text_model(documents(spark, []))
    assert collect_by_doc_id(
        identify_languages(documents(spark, ["text"]), empty_model), "lang"
    ) == {0: "und"}
    assert not filter_by_language(documents(spark, []), model).collect()


def test_parses_html_and_urls(spark):
    def evaluate(expression, inputs):
        df = create_small_df(spark, [(value,) for value in inputs], "x string")
        return dict(df.select("x", expression).collect())

    declarations = {
        '<HTML class="a" LANG="de-AT">': "de",
        "<html xml:lang='fr'>": "fr",
        '<html><meta content="es" http-equiv="Content-Language">': "es",
        '<html><p lang="it">': None,
        None: None,
    }
    assert evaluate(web.declared_language("x"), declarations) == declarations
    texts = {'a<script>x="</p>"</script>b<!-- <i> -->c&amp;<br/>d<style>': "a b c  d "}
    assert evaluate(web.visible_text("x"), texts) == texts
    hosts = {
        "https://someone@M.Example.co.uk:8080/a?b": [
            "co.uk",
            "example.co.uk",
            "m.example.co.uk",
        ],
        "shop.example.de./x": ["de", "example.de", "shop.example.de"],
        "http://10.0.0.1/": ["", "10.0.0.1", "10.0.0.1"],
        None: ["", "", ""],
    }
    assert evaluate(array(*web.host_levels(web.url_host("x")).values()), hosts) == hosts
