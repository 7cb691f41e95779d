"""Headerless, comma-delimited CSV: the exchange format of the bid job.

Reads are permissive: short rows are padded with NULL, surplus fields are
ignored and a number that does not parse becomes NULL.  Writes keep values
as they are (no trimming), quote with ``"`` and escape quotes by doubling them,
so what is written reads back unchanged with :func:`read_csv_output`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DELIMITER = ","
# Stands for quoted empty text while a file is read; the reader takes plain empty text for null.
_EMPTY = "\x00empty\x00"

# Files whose values may hold line breaks are read in one piece each, so a large task writes several.
ROWS_PER_FILE = 1_000_000

_WRITE_OPTIONS = {
    "maxRecordsPerFile": str(ROWS_PER_FILE),
    "sep": DELIMITER,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_READ_OPTIONS = {
    "sep": DELIMITER,
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_table(spark: SparkSession, path: str, schema, header: bool = False, multiline: bool = False) -> DataFrame:
    """Read delimited files with a fixed schema bound by position, never inferred.

    Input files are read line by line so that large files split across tasks;
    ``multiline`` is only needed for quoted values that contain line breaks.
    """
    reader = spark.read.schema(schema).options(**_READ_OPTIONS)
    reader = reader.option("multiLine", "true" if multiline else "false")
    return reader.option("header", "true" if header else "false").csv(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of text, in a single ``value`` column."""
    return spark.read.text(path)


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV; by default fail if the folder exists and write no header."""
    df.write.options(**_WRITE_OPTIONS).option("header", "true" if header else "false").mode(mode).csv(path)


def read_csv_output(spark: SparkSession, path: str, schema, header: bool = False) -> DataFrame:
    """Read back a folder written by :func:`write_csv` with the schema it was written with.

    Values may hold any line breaks.  Empty text comes back as empty text, and
    null as null.
    """
    reader = spark.read.schema(schema).options(**_READ_OPTIONS).option("multiLine", "true").option("lineSep", "\n")
    rows = reader.option("emptyValue", _EMPTY).option("header", "true" if header else "false").csv(path)
    texts = [f.name for f in rows.schema.fields if f.dataType.simpleString() == "string"]
    return rows.withColumns({c: F.when(rows[c] == _EMPTY, "").otherwise(rows[c]) for c in texts})
