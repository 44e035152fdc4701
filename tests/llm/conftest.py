"""Small corpora for the training-data operators."""

import pyarrow.parquet as pq
import pytest

from tests.llm.samples import EDGE_CASE_ROWS, as_documents


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def odd_documents(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    as_documents(spark, EDGE_CASE_ROWS).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_documents(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("none") / "documents.parquet")
    as_documents(spark, []).write.parquet(path)
    return spark.read.parquet(path)
