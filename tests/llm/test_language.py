import random

import pytest

from termflock.llm.language import TextModel, identify_languages
from termflock.plans.layout import create_df_from_rows
from tests.llm.corpus import SYLLABLES, prose, with_colliding_columns


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [(prose(rng, 300, lang), lang) for lang in list(SYLLABLES) * 10]
    rows += [(None, "xx"), ("a", None)]
    return TextModel.fit(create_df_from_rows(spark, rows, "text string, lang string"))


def collect_languages(spark, model, pages):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    df = create_df_from_rows(
        spark, rows, "page_id long, url string, html string"
    ).coalesce(3)
    return sorted(identify_languages(with_colliding_columns(df), model).collect())


def make_page(rng, lang, declared_lang=None, n_words=25):
    attribute = f" LANG='{declared_lang.upper()}-x'" if declared_lang else ""
    hidden_html = (
        f"<script>{prose(rng, 99, 'en')}</script><!-- {prose(rng, 99, 'en')} -->"
    )
    text = prose(rng, n_words, lang).replace("é", "&eacute;")
    return f"<html{attribute}>{hidden_html}<p>{text}</p></html>"


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(
    spark, model, either_plan
):
    rng = random.Random(1)
    sites = [(f"www.site{i}.de", "de") for i in range(20)]
    sites += [(f"site{i}.com", "en") for i in range(60)]
    sites += [(f"blog{i}.paris.com", "fr") for i in range(20)]
    sites += [("berlin.paris.com", "de")] * 12
    pages = [(f"https://{host}/a", make_page(rng, lang, lang)) for host, lang in sites]
    cases = {
        ("http://me@New.DE:80/", None): "de",
        ("https://shop.paris.com/?x=a.de", ""): "fr",
        ("berlin.paris.com/b", "<p>123</p>"): "de",
        ("https://other.com/", "<html lang=fr>"): "fr",
        ("https://berlin.paris.com/c", make_page(rng, "en", "de", 20_000)): "en",
        (None, None): "en",
    }
    actual = collect_languages(spark, model, pages + list(cases))
    assert [row.lang for row in actual] == [lang for _, lang in sites] + list(
        cases.values()
    )
    assert all(1 / 3 < row.confidence <= 1 for row in actual)
    assert actual[len(sites)].host == "new.de" and actual[-1].text_lang is None


def test_language_declared_by_every_page_has_low_weight(spark, model):
    rng = random.Random(2)
    pages = [
        (f"http://a.{lang}/", make_page(rng, lang, "en"))
        for lang in list(SYLLABLES) * 50
    ]
    assert (
        collect_languages(spark, model, [*pages, ("http://a.de/", "<html lang=en>")])[
            -1
        ].lang
        == "de"
    )


def test_host_signal_excludes_current_page_and_ties_use_first_language(spark, model):
    (page,) = collect_languages(
        spark, model, [("http://a.fr/", make_page(random.Random(3), "fr"))]
    )
    assert (page.lang, page.host_lang) == ("fr", "de")
    null_df = create_df_from_rows(
        spark, [(None, None, None)] * 2, "page_id long, url string, html string"
    )
    actual = (
        identify_languages(null_df, model)
        .select("page_id", "lang", "confidence")
        .collect()
    )
    assert actual == [(None, "de", pytest.approx(1 / 3))] * 2
