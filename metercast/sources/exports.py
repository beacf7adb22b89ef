"""Reader for CSV exports of meter readings."""

from pyspark.sql import DataFrame, SparkSession

from metercast.sources.schemas import TABLES, to_ddl

# Quoted values may contain commas and line breaks; embedded quotes are escaped by doubling.
CSV_FORMAT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
}


def read_exports(
    spark: SparkSession, path: str, line_sep: str | None = None, multi_line: bool = True
) -> DataFrame:
    """Read all CSV files under ``path`` as string columns, failing if a header does not match the schema.

    If ``line_sep`` is omitted, it is detected per file and normalised to a line feed, including inside values.
    With ``multi_line`` enabled, files are not splittable and each is read by a single task. Disable it for
    exports with one line per row so Spark can split large files.
    """
    reader = spark.read.schema(to_ddl(TABLES["reading_exports"])).options(**CSV_FORMAT)
    return reader.csv(
        str(path), enforceSchema=False, lineSep=line_sep, multiLine=multi_line
    )
