from random import Random

import pytest
from pyspark.sql import functions as F

from dealscope.llm.language_id import fit_text_model, identify_languages
from dealscope.llm.tables import CORPUS_SCHEMAS, read_corpus_table
from dealscope.operators.frames import literal_frame
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.support import data_folder

SYLLABLES = {
    "de": "sch ung ei keit ü ach",
    "en": "th ing wh ou ly ed",
    "fr": "eau é oi que aux ç",
}


def test_identifies_sample_page_languages_without_lang_attribute(spark):
    docs, pages = (
        read_corpus_table(spark, data_folder("sf0.01"), name)
        for name in ("documents", "pages")
    )
    labels = pages.select(
        "page_id", F.regexp_extract("html", '<html lang="(..)"', 1).alias("truth")
    )
    unlabelled_pages = pages.withColumn(
        "html", F.regexp_replace("html", '<html lang=".."', "<html")
    )
    predictions = identify_languages(unlabelled_pages, fit_text_model(docs)).join(
        labels, "page_id"
    )
    assert (
        predictions.agg(F.avg((F.col("lang") == F.col("truth")).cast("int"))).first()[0]
        > 0.97
    )


@pytest.fixture(scope="module")
def found(spark):
    """Return language predictions for synthetic pages, keyed by page ID. The 70 baseline pages share ID 0."""
    rng = Random(6)

    def make_html(language, word_count=40, declared=None):
        lang_attribute = f' lang="{declared}"' if declared else ""
        return f"<html{lang_attribute}><p>{generate_text(rng, word_count, SYLLABLES[language])}</p></html>"

    examples = [
        (generate_text(rng, 500, syllables), language)
        for language, syllables in SYLLABLES.items()
    ]
    examples += [(None, "EN "), ("no language", None), ("blank language", "")]
    sites = [("big.example.com", "en")] * 30 + [
        (f"site{n}.de", "de") for n in range(10)
    ]
    sites += [("www.shop.co.uk", "fr")] * 5 + [
        (f"{n}.shop.co.uk", "fr") for n in range(5)
    ]
    sites += [(f"other{n}.co.uk", "en") for n in range(20)]
    rows = [
        (0, f"https://{host}/", make_html(lang, declared=lang * (n % 2)))
        for n, (host, lang) in enumerate(sites)
    ]
    rows += [
        (1, "https://big.example.com/", make_html("de", declared="en")),
        (2, "HTTP://user@WWW.shop.co.uk.:80/x", "<html>12345</html>"),
        (3, "https://new.shop.co.uk/", ""),
        (4, "https://unseen.de/", None),
        (5, None, "<HTML class=a xml:lang='FR-ca'>"),
        (6, "not an address", '<meta content="de" http-equiv="Content-Language">'),
        (
            7,
            None,
            f"<nav>{make_html('en', 300)}</nav>{make_html('fr')}<script>{make_html('de', 300)}",
        ),
        (8, None, "<html lang=ja>" + "&eacute;eau&ccedil; " * 9 + "<" * 50_000),
        (9, None, make_html("de", 100_000)),
        (None, None, None),
        (None, None, None),
    ]
    model = fit_text_model(
        with_clashing_columns(
            literal_frame(spark, examples, "text string, lang string")
        )
    )
    pages = with_clashing_columns(literal_frame(spark, rows, CORPUS_SCHEMAS["pages"]))
    result = identify_languages(pages, model).collect()
    assert model.languages == ("de", "en", "fr") and len(result) == len(rows)
    return {row.page_id: row for row in result}


def test_unambiguous_text_overrides_markup_and_host(found):
    assert (found[1].lang, found[1].declared_lang) == ("de", "en") and found[
        9
    ].probability == 1


def test_page_without_text_falls_back_to_host_then_domain_then_suffix(found):
    assert [(found[n].lang, found[n].text_lang) for n in (2, 3, 4)] == [
        ("fr", None),
        ("fr", None),
        ("de", None),
    ]
    assert (
        found[2].host == "www.shop.co.uk"
        and found[2].probability > found[3].probability
    )


def test_uses_declared_language_without_other_signals(found):
    assert [(found[n].lang, found[n].host) for n in (5, 6)] == [
        ("fr", None),
        ("de", None),
    ]


def test_ignores_nav_and_script_content_and_decodes_entities(found):
    assert found[7].lang == found[8].lang == "fr"


def test_null_page_defaults_to_most_common_language(found):
    assert found[None].lang == "en" and found[None].probability < 0.8


def test_language_is_undetermined_without_training_examples(spark):
    model = fit_text_model(literal_frame(spark, [], "text string, lang string"))
    pages = literal_frame(
        spark, [(1, "https://example.org/", "<p>words")], CORPUS_SCHEMAS["pages"]
    )
    assert identify_languages(pages, model).first().lang == "und"
