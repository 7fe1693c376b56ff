"""Compare full query results with reference SQL on the sample corpus and edge cases."""

import pytest

from meterlake.llm import queries, queries_sql
from meterlake.llm.tables import BENCHMARK, DOCUMENTS
from tests.builders import write_table
from tests.comparison import assert_same_rows, run_sql
from tests.llm.texts import prose


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    """Write edge-case tables with synthetic hosts and benchmark items, and return the directory."""
    data_dir = str(tmp_path_factory.mktemp("odd"))
    item = prose(14, "item")
    texts = [
        None,
        "",
        " \n\t",
        "a\vb\xa0c\n\na\vb\xa0c",
        "la " * 3_000,
        "<É> two-WORDS! é 😀",
    ]
    texts += [
        f"😀 {item.upper().replace(' ', ', ')} #",
        item,
        item,
        prose(5_000, "long"),
    ]
    sources = [None, "", "https://www.Good.example/a", "good.example"]
    rows = [(text, source) for text in texts for source in sources]
    rows += [("buy", "spam.example")] * 30 + [(prose(40, "own"), "spam.example")]
    documents = [(n, text, None, source, None) for n, (text, source) in enumerate(rows)]
    items = [
        (9, item),
        (10, item),
        (10, item),
        (2, "Two words"),
        (None, "é"),
        (3, None),
        (4, "?"),
    ]
    write_table(DOCUMENTS.path_in(data_dir), DOCUMENTS, documents)
    write_table(BENCHMARK.path_in(data_dir), BENCHMARK, items)
    return data_dir


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize(
    "query", [queries.host_quality_verdicts, queries.benchmark_contamination]
)
def test_query_matches_reference_sql(spark, request, query, data):
    data_dir = request.getfixturevalue(data)
    sql = getattr(queries_sql, query.__name__.upper())
    assert_same_rows(query(spark, data_dir), run_sql(data_dir, sql))
