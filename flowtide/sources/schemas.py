"""Explicit schemas for all tables; schema inference is never used."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()

TRAFFIC_MEASURES = (
    "byte_count",
    "tx_byte_count",
    "rx_byte_count",
    "flow_count",
    "tx_flow_count",
    "rx_flow_count",
    "tcp_rsp_time",
    "app_rsp_time",
)
USAGE_MEASURES = (
    "application_count",
    "client_count",
    "server_count",
    *TRAFFIC_MEASURES,
)
ERROR_SCORES = (
    "test_rmse",
    "test_mape",
    "std_mape",
    "min_error_rate",
    "max_error_rate",
    "median_error_rate",
    "test_mape_98",
)

# A series is identified by a subset of these columns; keys unused by its report are null.
SERIES_KEYS = ("source", "application", "target_address", "location")
COMBINATION_KEYS = ("source", "application", "target_address")
RUN_KEYS = ("report", "run_date", "attempt")


def columns(data_type: DataType, *names: str) -> list[StructField]:
    """Build a ``StructField`` of the given type for each column name."""
    return [StructField(name, data_type) for name in names]


RUN_COLUMNS = (
    columns(TEXT, "report") + columns(DATE, "run_date") + columns(INT, "attempt")
)

FLOW = StructType(
    columns(BIGINT, "time_stamp")
    + columns(
        TEXT, "source", "zone", "target_address", "application", "applicationgroup"
    )
    + columns(BIGINT, "target_attribute_id", *TRAFFIC_MEASURES)
    + columns(TEXT, "user_data")
)
OPTIONAL_FLOW_COLUMNS = ("zone", "applicationgroup", "target_attribute_id", "user_data")

ATTRIBUTE = StructType(
    columns(BIGINT, "attribute_id", "time_stamp")
    + columns(
        TEXT, "source", "target_address", "target_type", "location", "detailed_location"
    )
    + columns(TEXT, "device_type", "profile", "username", "user_data1", "user_data2")
)

USAGE = StructType(
    columns(BIGINT, "time_stamp")
    + columns(TEXT, "source", "zone", "target_type", "target", "subtarget")
    + columns(BIGINT, *USAGE_MEASURES)
    + columns(TEXT, "user_data")
)

DUMP = StructType(columns(BIGINT, "line_id") + columns(TEXT, "file_name", "raw_line"))

SCORE = StructType(
    RUN_COLUMNS
    + columns(TEXT, *SERIES_KEYS)
    + columns(BIGINT, "series_length")
    + columns(DOUBLE, *ERROR_SCORES, "total_run_time")
)

FORECAST = StructType(
    RUN_COLUMNS
    + columns(TEXT, "source", "application")
    + columns(TIMESTAMP, "ds")
    + columns(DOUBLE, "yhat")
)

RUN_TIME = StructType(RUN_COLUMNS + columns(DOUBLE, "minutes"))

COMBINATION = StructType(
    columns(TEXT, *COMBINATION_KEYS)
    + columns(BIGINT, "row_count")
    + columns(INT, "count_flag")
)

REQUEST = StructType(
    columns(BIGINT, "request_id") + columns(TEXT, "report", *SERIES_KEYS)
)

EXCLUDED_SOURCE = StructType(columns(TEXT, "source"))

OPTION = StructType(columns(TEXT, "option_key", "option_value"))

INPUT_TABLES = {
    "datapoint": FLOW,
    "datapoint_feed": FLOW,
    "datapoint_dump": DUMP,
    "target_attribute": ATTRIBUTE,
    "attribute_feed": ATTRIBUTE,
    "attribute_dump": DUMP,
    "application_usage": USAGE,
    "score_history": SCORE,
    "forecast_history": FORECAST,
    "series_request": REQUEST,
    "excluded_source": EXCLUDED_SOURCE,
    "product_option": OPTION,
}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast the columns of ``df`` to match ``schema``; raise if any is missing."""
    existing_columns = {name.lower() for name in df.columns}
    missing_columns = [
        name for name in schema.names if name.lower() not in existing_columns
    ]
    if missing_columns:
        raise ValueError(f"missing columns: {', '.join(missing_columns)}")
    return df.selectExpr(
        *(
            f"cast(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )
