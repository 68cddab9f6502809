"""Read and write a lossless CSV dialect: RFC 4180 quoting, null as an empty field, the empty string as ``""``."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame, path: str, mode: str = "errorifexists", split_by: Sequence[str] = ()
) -> None:
    """Write a directory of CSV files in parallel, each with a header, optionally partitioned by ``split_by``."""
    df.write.options(**_DIALECT).partitionBy(*split_by).mode(mode).csv(path)


def read_csv(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read CSV files, failing on a header that does not match ``schema`` or on a malformed record."""
    # Spark reads any field equal to nullValue as null, quoted or not. A random sentinel ensures that
    # only unquoted empty fields become null.
    options = {
        "nullValue": uuid.uuid4().hex,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**_DIALECT, **options).csv(list(paths))
