import pytest

from meteospark.llm import queries, sql
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.contaminated_documents, sql.CONTAMINATED_DOCUMENTS),
        (queries.highest_inner_products, sql.HIGHEST_INNER_PRODUCTS),
        (queries.near_duplicate_components, sql.NEAR_DUPLICATE_COMPONENTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, medium_dir, query, statement):
    expected = run_sql(medium_dir, statement)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, medium_dir), expected)
