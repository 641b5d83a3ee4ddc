"""Writing results: Parquet tables and CSV exports.

A written table is read back, so the caller's next steps start from stored
files instead of recomputing the lineage that produced them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return it read back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header to a new folder.

    Quotes are escaped by doubling and surrounding spaces are kept, so text
    round-trips exactly; an empty table still gets a header.
    """
    (df.write
       .option("header", True)
       .option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(path))


# Null marker used when reading: the writer leaves NULL fields empty and
# quotes empty strings, and a marker that never occurs keeps the two apart.
_READ_NULL = "\u0000"


def read_csv(spark, path: str, schema: str) -> DataFrame:
    """Read a CSV written by :func:`write_csv` with its declared schema;
    NULLs and empty strings both survive."""
    return (spark.read.schema(schema)
            .option("header", True).option("escape", '"').option("multiLine", True)
            .option("nullValue", _READ_NULL)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path))
