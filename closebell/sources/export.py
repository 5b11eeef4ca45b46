"""Export DataFrames as JSON Lines, with values limited to numbers, strings, booleans and explicit nulls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    struct,
    to_json,
    transform,
    transform_values,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from closebell.functions.text import format_iso_timestamp


def to_json_compatible(df: DataFrame) -> DataFrame:
    """Convert decimals to doubles, dates and timestamps to ISO 8601 strings, and NaN and infinity to null."""
    quoted_names = {
        field.name: "`" + field.name.replace("`", "``") + "`" for field in df.schema
    }
    return df.select(
        *(
            _to_json_value(col(quoted_names[field.name]), field.dataType).alias(
                field.name
            )
            for field in df.schema
        )
    )


def to_json_lines(df: DataFrame) -> DataFrame:
    """Serialize each row to a JSON object string."""
    return to_json_compatible(df).select(
        to_json(struct("*"), {"ignoreNullFields": "false"}).alias("json")
    )


def export_json(df: DataFrame, output_dir: str) -> DataFrame:
    """Write ``df`` to a new directory as UTF-8 JSON Lines, and return a DataFrame that reads the written files."""
    export_df = to_json_compatible(df)
    export_df.write.json(
        output_dir, mode="errorifexists", encoding="UTF-8", ignoreNullFields=False
    )
    return df.sparkSession.read.json(output_dir, schema=export_df.schema)


def _to_json_value(value: Column, data_type: DataType) -> Column:
    match data_type:
        case DecimalType():
            return value.cast("double")
        case DoubleType() | FloatType():
            return when(F.abs(value) < float("inf"), value)
        case DateType():
            return value.cast("string")
        case TimestampNTZType():
            return format_iso_timestamp(value)
        case TimestampType():
            since_epoch = expr("INTERVAL 1 MICROSECOND") * unix_micros(value)
            return concat(
                format_iso_timestamp(expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch),
                lit("+00:00"),
            )
        case ArrayType():
            return transform(
                value, lambda element: _to_json_value(element, data_type.elementType)
            )
        case MapType():
            return transform_values(
                value, lambda _, element: _to_json_value(element, data_type.valueType)
            )
        case StructType():
            fields = (
                _to_json_value(value[field.name], field.dataType).alias(field.name)
                for field in data_type
            )
            return when(value.isNotNull(), struct(*fields))
    return value
