"""Readers for landed input data, always with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from leadloom import schemas


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name`` under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir`` using its schema in ``schemas.SCHEMAS_BY_TABLE``."""
    return read_parquet(
        spark, table_path(data_dir, name), schemas.SCHEMAS_BY_TABLE[name]
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_parquet(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory with the given schema."""
    return spark.read.schema(schema).parquet(str(location))


def read_json_lines(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Read JSON Lines, keeping the raw text of each corrupt record in ``torn_line`` (null for valid records)."""
    parse_schema = StructType([*schema.fields, StructField("torn_line", StringType())])
    lines_df = spark.read.text(str(location)).filter(F.trim("value") != "")
    parsed_col = F.from_json(
        "value", parse_schema, {"columnNameOfCorruptRecord": "torn_line"}
    )
    return lines_df.select(F.inline(F.array(parsed_col)))
