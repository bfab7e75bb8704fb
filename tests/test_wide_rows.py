"""Tests that the codegen method size limit for wide rows is applied to externally created Spark sessions."""

import pytest

from holdfast.sources.tables import read_table

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


@pytest.mark.parametrize("own", [None, "20000"])
def test_read_table_sets_huge_method_limit_unless_configured(spark, tmp_path, own):
    session = spark.newSession()
    session.conf.unset(HUGE_METHOD_LIMIT_KEY)
    if own:
        session.conf.set(HUGE_METHOD_LIMIT_KEY, own)
    (tmp_path / "subscribers.parquet").mkdir()
    read_table(session, str(tmp_path), "subscribers")
    assert session.conf.get(HUGE_METHOD_LIMIT_KEY) == (own or "8000")
