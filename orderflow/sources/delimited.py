"""Unquoted delimited records with declared types.

Records carry the key fields, then the value fields, separated by one
character with no quoting; NULL is an empty field.  Because nothing is
quoted, a text value holding the separator or a line break would corrupt its
record, so such rows are rejected (written to a reject list) instead of
written.  Empty strings read back as NULL, like NULLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

#: Most records in a file.  One task reads a compressed file whole.
FILE_RECORDS = 1_000_000


def _options(sep: str) -> dict[str, str]:
    if len(sep) != 1 or sep in "\r\n":
        raise ValueError("the separator must be one character other than a line break")
    return {
        "sep": sep,
        "quote": "",
        "escape": "",
        "nullValue": "",
        "emptyValue": "",
        "header": "false",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": TIMESTAMP_FORMAT,
        "timestampFormat": TIMESTAMP_FORMAT,
        "dateFormat": "yyyy-MM-dd",
        "encoding": "UTF-8",
        "lineSep": "\n",
        "mode": "FAILFAST",
    }


def unsafe_text(schema: T.StructType, sep: str) -> Column:
    """True for rows with a text field holding ``sep``, ``\\r`` or ``\\n``."""
    bad = F.lit(False)
    for f in schema.fields:
        if isinstance(f.dataType, T.StringType):
            c = F.col(f.name)
            hit = c.contains(sep) | c.contains("\r") | c.contains("\n")
            bad = bad | F.coalesce(hit, F.lit(False))
    return bad


@dataclass(frozen=True)
class WrittenRecords:
    written: int
    rejected: int


def write_records(df: DataFrame, path: str, reject_path: str, keys: list[str], values: list[str],
                  sep: str = "|") -> WrittenRecords:
    """Write ``df`` as records (keys, then values) to gzip files in ``path``, and
    rows that cannot be written safely to ``reject_path`` as Parquet."""
    ordered = df.select(*keys, *values)
    bad = unsafe_text(ordered.schema, sep)
    flagged = ordered.withColumn("_bad", bad)
    flagged.filter(F.col("_bad")).drop("_bad").write.mode("errorifexists").parquet(reject_path)
    flagged.filter(~F.col("_bad")).drop("_bad").write.mode("errorifexists").options(
        **_options(sep), compression="gzip", maxRecordsPerFile=FILE_RECORDS).csv(path)
    spark = df.sparkSession
    return WrittenRecords(spark.read.options(**_options(sep)).schema(ordered.schema).csv(path).count(),
                          spark.read.parquet(reject_path).count())


def read_records(spark: SparkSession, path: str, schema: T.StructType, sep: str = "|") -> DataFrame:
    """Read records written by :func:`write_records` with declared types;
    ``schema`` lists the fields in record order."""
    return spark.read.options(**_options(sep)).schema(schema).csv(path)
