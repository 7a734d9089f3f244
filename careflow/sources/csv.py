"""Headered CSV exports of the clinical tables, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from careflow.schemas import SOURCE_SCHEMAS

# Timestamps in the exports are ISO-8601 with an offset ("2019-02-17T05:07:38Z").
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
CSV_DATE_FORMAT = "yyyy-MM-dd"


def csv_typed_read(spark: SparkSession, path: str, table: str, schema: StructType | None = None,
                   multi_line: bool = False) -> DataFrame:
    """Read one headered CSV table from a folder with its declared schema.

    Only ``*.csv`` files are read, so marker and side files in the folder are
    ignored. The header must name the declared columns (the read fails
    otherwise), empty fields read as NULL, and text keeps its case and spaces.
    ``multi_line`` allows quoted fields with line breaks at the cost of
    reading each file in one task.
    """
    schema = schema or SOURCE_SCHEMAS[table]
    return (spark.read.schema(schema)
            .option("header", True)
            .option("enforceSchema", False)
            .option("mode", "FAILFAST")
            .option("pathGlobFilter", "*.csv")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("multiLine", multi_line)
            .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
            .option("dateFormat", CSV_DATE_FORMAT)
            .csv(path))


def csv_write(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite a headered CSV table that ``csv_typed_read`` reads back
    exactly (spaces kept, timestamps with their offset)."""
    out = df.repartition(1) if single_file else df
    (out.write.mode("overwrite")
     .option("header", True)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
     .option("dateFormat", CSV_DATE_FORMAT)
     .csv(path))
