"""Test reading from paths that do not exist."""

import pytest
from pyspark.errors import AnalysisException

from meterwash.llm.token_store import TokenStore
from meterwash.llm.warc import read_index


@pytest.mark.parametrize(
    "read", [read_index, lambda spark, path: TokenStore(spark, path).read()]
)
def test_missing_path_raises_and_is_not_created(spark, tmp_path, read):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read(spark, str(tmp_path / "mistyped"))
    assert not list(tmp_path.iterdir())
