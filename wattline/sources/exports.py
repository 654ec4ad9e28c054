"""Readings as headed CSV files for other tools, without loss.

Numbers are written with all digits that tell them apart, times with their fraction.
Text keeps its outer spaces, and is quoted where it holds a comma, a quote or a line
break; a quote inside is doubled. A missing value is an empty field, empty text is ``""``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DIALECT = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
#: Stands for a field left empty; as no text holds it, quoted empty text stays text.
_MISSING = "\x00"
ROWS_PER_FILE = 5_000_000


def export_csv(rows: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``rows`` to the folder ``path`` in place of an earlier export; no rows give one file with the header."""
    text = rows.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in rows.columns])
    if text.isEmpty():
        text = text.sparkSession.createDataFrame([], text.schema).coalesce(1)
    text.write.mode("overwrite").options(**_DIALECT, emptyValue='""', maxRecordsPerFile=str(rows_per_file)).csv(path)


def read_exported_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of ``export_csv`` with the types of ``schema``; a field that does not fit its type fails the job."""
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    reader = spark.read.schema(text).options(**_DIALECT, multiLine="true", nullValue=_MISSING, emptyValue="", mode="FAILFAST", enforceSchema="false")
    return reader.csv(path).select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema])
