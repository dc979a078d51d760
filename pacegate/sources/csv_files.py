"""Readers for CSV files with a header row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, when
from pyspark.sql.types import StringType, StructField, StructType

from pacegate.operators.ordered import with_row_numbers

ROW_NUMBER = "row_no"

# Maps alternative header names to canonical column names.
HEADER_ALIASES = {"position": "position_km"}

# RFC 4180 quoting. The null sentinel never occurs in text, so an unquoted empty field is read
# as null and a quoted one as the empty string.
CSV_DIALECT = {"header": "true", "escape": '"', "nullValue": "\0"}

_MIN_ID = -(2**63)


def read_csv(spark: SparkSession, path: str, schema: str, **options: str) -> DataFrame:
    """Read a CSV file or folder, matching trimmed header names to the columns in ``schema``.

    All files in a folder must have the same layout. If ``row_no`` is in the schema but not in
    the header, rows are numbered in file order. ``options`` are passed to Spark's CSV reader.
    """
    target_schema = StructType.fromDDL(schema)
    options = CSV_DIALECT | options
    column_names = map(str.strip, spark.read.options(**options).csv(path).columns)
    header = [HEADER_ALIASES.get(name, name) for name in column_names]
    if missing := set(target_schema.names) - set(header) - {ROW_NUMBER}:
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")

    types = {field.name: field.dataType for field in target_schema}
    file_schema = StructType(
        [StructField(name, types.get(name, StringType())) for name in header]
    )
    df = spark.read.schema(file_schema).options(**options).csv(path)
    if ROW_NUMBER in target_schema.names and ROW_NUMBER not in header:
        sort_columns = {
            "_file": col("_metadata.file_path"),
            "_block": col("_metadata.file_block_start"),
            "_line": monotonically_increasing_id(),
        }
        df = with_row_numbers(
            df.withColumns(sort_columns), list(sort_columns), ROW_NUMBER
        )
    return df.select(*target_schema.names)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as (line_id, file_name, line_text), splitting large files across tasks.

    IDs are unique, and the first line of each file has the lowest ID in that file.
    """
    is_first_block = col("_metadata.file_block_start") == 0
    line_id = monotonically_increasing_id() + when(is_first_block, _MIN_ID).otherwise(0)
    return spark.read.text(path).select(
        line_id.alias("line_id"),
        col("_metadata.file_path").alias("file_name"),
        col("value").alias("line_text"),
    )
