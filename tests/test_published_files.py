"""Tests for Parquet column statistics in published tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from readerpulse.config import HIGH, LOW
from readerpulse.storage.warehouse import Warehouse
from tests.compare import to_sorted_tuples
from tests.tables import RUN_DATE


@pytest.mark.parametrize("is_history", [False, True])
def test_only_label_columns_omit_statistics_and_still_filter_correctly(
    spark, tmp_path, is_history
):
    df = spark.range(3000, numPartitions=1).selectExpr(
        "string(id) AS userid",
        f"'{RUN_DATE}' AS period_current",
        "id AS events",
        f"CASE id % 3 WHEN 0 THEN '{LOW}' WHEN 1 THEN '{HIGH}' END AS bin",
    )
    warehouse = Warehouse(spark, str(tmp_path))
    stored_df = (
        warehouse.replace_runs("bins", df, [RUN_DATE])
        if is_history
        else warehouse.replace("bins", df)
    )

    (file,) = Path(warehouse.root).rglob("*.parquet")
    columns = pq.read_metadata(file).row_group(0).to_dict()["columns"]
    assert [
        column["path_in_schema"] for column in columns if not column["is_stats_set"]
    ] == ["bin"]
    for predicate in (
        f"bin = '{LOW}'",
        f"bin != '{LOW}'",
        f"bin > '{LOW}'",
        "bin LIKE '3%'",
        "bin IS NULL",
    ):
        assert len(actual := to_sorted_tuples(stored_df.where(predicate))) == 1000
        assert actual == to_sorted_tuples(df.where(predicate))
