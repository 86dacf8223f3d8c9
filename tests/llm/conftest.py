"""Fixtures for the corpus operators."""

import re

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from shareledger.llm.frames import MAX_BROADCAST_BYTES
from tests.llm.samples import physical_plan
from tests.support import settings


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcasts to force the shuffle joins normally used only for huge lookup tables."""
    with settings(
        spark, {MAX_BROADCAST_BYTES: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield


@pytest.fixture
def no_python(monkeypatch):
    """Fail if any table that the test writes, scratch tables included, is computed in Python."""
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(writer, *args, **kwargs):
        assert not re.search(
            "Python|Pandas|Arrow|ExistingRDD", physical_plan(writer._df)
        )
        return original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
