"""Test the queries that can be expressed in SQL against their reference SQL."""

import pytest

from tests.building import append_parquet_file
from tests.comparing import assert_same_table, run_sql
from tests.llm.corpus import prose
from wickline.llm import queries
from wickline.llm.tables import DOCUMENTS, PAGES

QUERIES_WITH_SQL = [
    queries.exact_copies,
    queries.jaccard_components,
    queries.url_verdicts,
    queries.warc_round_trip,
]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd-corpus")
    long_text = prose(1, 200)
    texts = [
        None,
        "",
        " \t",
        "One",
        "one",
        "one\n",
        "É",
        "é",
        "a b",
        "a\xa0b",
        "a  B",
        long_text,
        f"{long_text} end",
        "x " * 50,
        "x x x",
    ]
    append_parquet_file(
        data_dir,
        DOCUMENTS,
        [{"doc_id": i - 3, "text": text} for i, text in enumerate(texts)],
    )
    urls = [
        *(
            None,
            "",
            "example.com/en/",
            "http://com",
            "http://com/",
            "HTTP://WWW.Example.COM/en/a",
        ),
        *(
            "x://a.example.com/en/",
            "http://example.com/EN/",
            "http://myexample.com/en/",
        ),
        *("http://a.net/es", "http://a.net/es/?x#y", "http://planet/fr/"),
        *(
            "http://a.net:80/fr/",
            "http://a.org?u=http://b.net/fr/",
            "http://casino-bets.org/",
            "http://a.org/casino",
        ),
    ]
    append_parquet_file(
        data_dir,
        PAGES,
        [
            (page_id, url, [None, "", "<p>é</p>", f"{page_id}"][page_id % 4])
            for page_id, url in enumerate(urls)
        ],
    )
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_realistic_data(spark, medium_dir, query):
    assert_same_table(
        query(spark, medium_dir),
        run_sql(queries.get_sql_statement(query.__name__), medium_dir),
    )


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_edge_cases(spark, many_partitions, odd_dir, query):
    assert_same_table(
        query(spark, odd_dir),
        run_sql(queries.get_sql_statement(query.__name__), odd_dir),
    )
