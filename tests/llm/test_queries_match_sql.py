import duckdb
import pytest

from tests.compare import assert_same_rows
from wardlake.llm import queries, queries_sql

REFERENCE_SQL = {
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.embedding_groups: queries_sql.EMBEDDING_GROUPS,
    queries.quality_verdicts: queries_sql.QUALITY_VERDICTS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_corpus_query_matches_reference_sql(spark, data_folder, query):
    corpus_dir = data_folder / "sf0.01"
    connection = duckdb.connect()
    for table_name in ("documents", "embeddings"):
        connection.read_parquet(f"{corpus_dir}/{table_name}.parquet").create_view(
            table_name
        )
    assert_same_rows(
        query(spark, str(corpus_dir)), connection.sql(REFERENCE_SQL[query])
    )
