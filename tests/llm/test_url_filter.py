from collections import Counter

import pytest

from stationlens.llm.__main__ import main
from stationlens.llm.queries import URL_RULES, url_filter
from stationlens.llm.url_filter import UrlVocabulary, classify_urls
from tests.llm.corpus import documents, sample
from tests.support import sample_folder

PAGES_SCHEMA = "page_id bigint, url string"
# Synthetic URLs, each with its expected host, path, matched rule and verdict.
CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("casino.org/es/", "", "", None, "block"),
    ("HTTP://WWW.Éxample.ORG/Es/?q=a://b", "www.Éxample.org", "/Es/", "org/", "allow"),
    (
        "http://a.example.org/es/1#x",
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/19", "example.org", "/en/19", "example.org/en/1", "block"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("http://casino.com/fr/", "casino.com", "/fr/", "com/fr/", "allow"),
    ("://com/de/\nx", "com", "/de/\nx", "com/de/", "block"),
    ("http://a.net/?go=%43asino777", "a.net", "/", None, "block"),
    (
        "http://sussex.net/specialist/alphabet",
        "sussex.net",
        "/specialist/alphabet",
        None,
        "allow",
    ),
    (
        "http://adult.net/adult/adult-education",
        "adult.net",
        "/adult/adult-education",
        None,
        "allow",
    ),
    ("http://cheap-pills.net/", "cheap-pills.net", "/", None, "block"),
    ("http://a.net/free-hot-soup", "a.net", "/free-hot-soup", None, "allow"),
    (
        "http://a.net/" + "b/" * 50_000 + "xxx",
        "a.net",
        "/" + "b/" * 50_000 + "xxx",
        None,
        "block",
    ),
]


def test_rules_take_precedence_and_terms_match_on_word_boundaries(spark):
    cases = [(page_id, *case) for page_id, case in enumerate(CASES)] + [
        (None, *CASES[4]),
        (4, *CASES[4]),
    ]
    result = classify_urls(
        documents(spark, [case[:2] for case in cases], PAGES_SCHEMA), URL_RULES
    )
    assert Counter(row[:5] for row in result.collect()) == Counter(
        (page_id, *expected) for page_id, _, *expected in cases
    )


def test_custom_and_empty_vocabularies(spark):
    pages = documents(spark, [(1, "http://red-fox.net/red")], PAGES_SCHEMA)
    overlapping_vocabulary = UrlVocabulary(
        strict=(), soft={"Red": 1.0, "red-fox": 0.75, "ox": 9.0}
    )
    assert classify_urls(pages, {}, overlapping_vocabulary).first()[4:] == (
        "block",
        0,
        2,
        1.75,
    )
    assert (
        classify_urls(pages, {}, UrlVocabulary(strict=(), soft={})).first().verdict
        == "allow"
    )


def test_classifies_every_sample_page(spark):
    result = url_filter(spark, sample_folder("sf0.01")).collect()
    expected_hosts = {
        page["page_id"]: page["url"].split("/")[2] for page in sample("pages", "sf0.01")
    }
    assert {row.page_id: row.host for row in result} == expected_hosts


def test_empty_table(spark):
    assert classify_urls(documents(spark, [], PAGES_SCHEMA), URL_RULES).collect() == []


def test_cli_saves_result(spark, tmp_path):
    command = [
        "url_filter",
        "--tables",
        sample_folder("sf0.001"),
        "--save",
        str(tmp_path / "verdicts"),
    ]
    main(command)
    assert spark.read.parquet(str(tmp_path / "verdicts")).count() == len(
        sample("pages")
    )
    with pytest.raises(SystemExit):
        main([*command, "--output", str(tmp_path)])
