"""Tests that the CLI writes a report and never overwrites an existing one."""

import pytest
from pyspark.errors import AnalysisException

from tapeloom.llm.__main__ import main
from tests.llm.corpus import make_documents
from tests.rows import collect_tuples


def test_writes_report_and_fails_if_output_exists(spark, tmp_path):
    # The email address is fictional.
    make_documents(spark, [(1, "write to ada@example.org"), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    args = ["pii_pseudonyms", str(tmp_path), f"{tmp_path}/report"]
    main(args)
    assert collect_tuples(spark.read.parquet(args[-1]), "doc_id", "n_pii") == [
        (1, 1),
        (2, 0),
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)
