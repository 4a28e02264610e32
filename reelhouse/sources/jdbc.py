"""Publishing the model's tables to a relational database over JDBC.

Every executor writes its partitions straight to the database, so the URL
must name a server all workers reach; credentials come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def overwrite_tables(tables: dict[str, DataFrame], url: str, properties: dict[str, str],
                     num_partitions: int | None = None) -> DataFrame:
    """Replace each named database table with its DataFrame, then count it back.

    Inputs cached by the caller are released after their write.  Returns
    ``(table_name, rows_read_back)``.
    """
    spark: SparkSession | None = None
    counts = []
    for name, df in tables.items():
        spark = df.sparkSession
        out = df.repartition(num_partitions) if num_partitions else df
        out.write.jdbc(url, name, mode="overwrite", properties=properties)
        if df.is_cached:
            df.unpersist()
        back = spark.read.jdbc(url, name, properties=properties)
        counts.append(back.agg(F.count(F.lit(1)).alias("rows_read_back"))
                      .select(F.lit(name).alias("table_name"), "rows_read_back"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
