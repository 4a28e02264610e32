"""Comma-separated export that survives a round trip.

Quoting follows RFC 4180: fields holding a comma, quote, CR or LF are quoted
with doubled inner quotes, an empty string is written as ``""`` and a NULL
as an empty field, and spaces are kept.  A file with line breaks inside fields
is read by one task, so parallel writers begin a new file after a number of
rows; ask for ``single_file`` only when a consumer needs it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

# On reading, an unquoted empty field is NULL and a quoted one ("") the empty
# string; the NUL character stands for "no NULL marker" as no text holds it.
READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


#: rows of one file at most, unless a single file is asked for
FILE_ROWS = 100_000


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Write ``df`` as headed CSV to a new folder ``path``; return it read back with ``df``'s schema.

    An existing ``path`` is an error: the export never clears a folder.
    """
    out = df.coalesce(1) if single_file else df
    rows = 0 if single_file else FILE_ROWS  # 0: no limit
    out.write.mode("errorifexists").options(maxRecordsPerFile=rows, **WRITE_OPTIONS).csv(path)
    return read_csv(df.sparkSession, path, df.schema)


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read.options(**READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
