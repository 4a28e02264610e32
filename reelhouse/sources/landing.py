"""A landing folder: delivered CSV and ZIP files and exported documents, as they lie on storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_DELIVERED = "*.{[cC][sS][vV],[zZ][iI][pP]}"
_DOCUMENTS = "*.{json,jsonl}"
_KNOWN = r"(?i)\.(csv|zip|json|jsonl)\z"


def _files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", pattern).load(folder))


def delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, content)`` of every file under ``folder`` but exported documents.

    Only CSV and ZIP files are opened; others are listed without content.
    """
    delivered = _files(spark, folder, _DELIVERED).select("path", "content")
    others = _files(spark, folder).select("path").where(~F.col("path").rlike(_KNOWN))
    return delivered.unionByName(others.withColumn("content", F.lit(None).cast("binary")))


def exported_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_oid, body)`` of every document in the JSON-lines files under ``folder``."""
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", _DOCUMENTS)
             .text(folder).where(F.trim("value") != ""))
    return lines.select(F.from_json("value", "_id struct<`$oid`: string>")["_id"]["$oid"].alias("doc_oid"),
                        F.col("value").alias("body"))
