import pytest

from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    with_conflicting_columns(documents(spark, edge_case_rows())).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def nothing(spark):
    return documents(spark, [])
