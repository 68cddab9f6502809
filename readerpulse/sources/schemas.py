"""Declared schemas of the input tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "activity": _build_schema(
        hit_id=LongType(),
        customer_id=StringType(),
        activity_date=DateType(),
        product=StringType(),
        session_id=StringType(),
        event_type=StringType(),
        previous_hit_page_name=StringType(),
        is_comment=IntegerType(),
        is_share=IntegerType(),
        is_save_add=IntegerType(),
        is_save_remove=IntegerType(),
        is_video_play=IntegerType(),
        is_video_complete=IntegerType(),
        time_spent_secs=DoubleType(),
        content_id=StringType(),
        hit_time=TimestampNTZType(),
        load_date=DateType(),
    ),
    "account_snapshots": _build_schema(
        cpn=StringType(),
        subscription_status_code=StringType(),
        mpc=StringType(),
        print_or_digi_flag=StringType(),
        contract_start_date=StringType(),
        dt=DateType(),
    ),
    "content_catalogue": _build_schema(
        content_key=StringType(), section_level2=StringType(), dt=DateType()
    ),
    "content_reference": _build_schema(
        article_id=StringType(), section_name=StringType()
    ),
    "product_rules": _build_schema(
        product_name=StringType(), forced_section=StringType()
    ),
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a source or has the wrong type."""


def column_report(table: str, df: DataFrame) -> DataFrame:
    """Report the status (ok, missing, wrong_type or extra) and null count of each declared or actual column."""
    actual_types = _type_names(df.schema)
    statuses = dict.fromkeys(actual_types, "extra")
    for column, expected_type in _type_names(SCHEMAS[table]).items():
        statuses[column] = {None: "missing", expected_type: "ok"}.get(
            actual_types.get(column), "wrong_type"
        )

    def build_row(column: str, status: str) -> Column:
        nulls = (
            F.lit(None).cast("long")
            if status == "missing"
            else F.count_if(df[f"`{column}`"].isNull())
        )
        return F.struct(
            F.lit(column).alias("column_name"),
            F.lit(status).alias("status"),
            nulls.alias("null_rows"),
        )

    report_df = df.agg(
        F.array(*(build_row(*entry) for entry in statuses.items())).alias("lines")
    )
    return report_df.select(F.lit(table).alias("source"), F.inline("lines"))


def find_schema_mismatches(table: str, actual_schema: StructType) -> list[str]:
    """Return a message for each declared column that is missing or has the wrong type. Extra columns are ignored."""
    actual_types = _type_names(actual_schema)
    return [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in _type_names(SCHEMAS[table]).items()
        if actual_types.get(column) != expected_type
    ]


def _type_names(schema: StructType) -> dict[str, str]:
    # Treat timestamp and timestamp_ntz as equal: the inferred type depends on the session, and both are readable.
    return {
        field.name: field.dataType.simpleString().removesuffix("_ntz")
        for field in schema
    }
