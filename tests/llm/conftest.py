import os
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallywatch.llm import parcels
from tests.llm.corpus import DOCUMENT_SCHEMA

# Names of the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "block position document shard payload node mask bits component identity host groups draw width score kept "
    "n_words n_tokens passages family original _salt"
).split()


@pytest.fixture(scope="session")
def table(spark):
    def build_df(rows, schema=DOCUMENT_SCHEMA):
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        return spark.createDataFrame(
            pa.Table.from_pylist(
                [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
            )
        )

    return build_df


@pytest.fixture(scope="session")
def cluttered(table):
    """Return a DataFrame factory that adds extra columns with conflicting names."""
    return lambda *args: table(*args).withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "odd.name"], lit("extra"))
    )


@pytest.fixture
def relays(monkeypatch):
    """Lower the fan-out so that shuffle messages are routed through relays, as on a very large corpus."""
    monkeypatch.setattr(parcels, "FAN_OUT", 6)


@pytest.fixture(scope="session")
def failing_once():
    """Return a transform that makes the first attempt of each task fail after emitting its last row."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return lambda df: df.mapInArrow(fail_first_attempt, df.schema)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])
