"""Storage backends for named tables: a directory of Parquet tables or a SQL database.

Jobs take a source store and a target store, so the same job works with either backend.
"""

from abc import ABC, abstractmethod
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from metercast.session import materialize, new_scratch_path
from metercast.sources import files
from metercast.sources.schemas import TABLES, Schema


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns declared in its schema."""


def conform_to_schema(df: DataFrame, schema: Schema, table: str) -> DataFrame:
    """Select and cast the columns in ``schema``. Raise :class:`MissingColumnsError` if any are missing."""
    actual_columns = {name.lower() for name in df.columns}
    missing_columns = [name for name in schema if name not in actual_columns]
    if missing_columns:
        raise MissingColumnsError(
            f"{table} lacks the columns {', '.join(missing_columns)}"
        )
    return df.selectExpr(
        *[
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in schema.items()
        ]
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = [
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in schema.items()
    ]
    return spark.range(1).selectExpr(*null_exprs).filter("false")


class Store(ABC):
    """Reads and appends to the tables declared in :mod:`metercast.sources.schemas`."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def read(self, table: str) -> DataFrame:
        """Read a table and conform it to its declared schema."""
        return conform_to_schema(self._load(table), TABLES[table], table)

    def read_written(self, table: str) -> DataFrame:
        """Read an output table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.read(table)
            if self.exists(table)
            else create_empty_df(self.spark, TABLES[table])
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Conform ``df`` to the table's schema and append it, creating the table if needed."""
        self._save(table, conform_to_schema(df, TABLES[table], table))

    def for_reuse(self, df: DataFrame) -> DataFrame:
        """Return a DataFrame read from this store in a form that is cheap to scan repeatedly."""
        return df

    @abstractmethod
    def exists(self, table: str) -> bool:
        """Return whether the table exists and can be read."""

    @abstractmethod
    def _load(self, table: str) -> DataFrame:
        """Load the table as stored, without enforcing its schema."""

    @abstractmethod
    def _save(self, table: str, df: DataFrame) -> None:
        """Append a DataFrame that already conforms to the declared schema."""


class ParquetStore(Store):
    """Stores each table as a file or directory named ``<table>.parquet`` under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "ParquetStore":
        """Create an empty store in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "tables"))

    def path(self, table: str) -> str:
        """Return the table's storage path."""
        return f"{self.folder}/{table}.parquet"

    def exists(self, table: str) -> bool:
        # A failed initial write leaves a directory containing only hidden temporary files.
        return any(
            not name.startswith(("_", "."))
            for name in files.list_child_names(self.spark, self.path(table))
        )

    def _load(self, table: str) -> DataFrame:
        # Passing the schema to the reader would fill missing columns with nulls instead of raising an error.
        return self.spark.read.parquet(self.path(table))

    def _save(self, table: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(table))


class JdbcStore(Store):
    """Reads and writes a SQL database using at most ``connections`` concurrent connections.

    ``options``, such as the user and password, are passed to Spark's JDBC source. ``queries`` maps table
    names to custom SQL queries, for databases that use different table or column names.
    """

    # JDBC partition column per table, split into one range per connection. Histories are partitioned by
    # arrival order rather than by request, so that a large request is not read over a single connection.
    SLICE_COLUMNS = {
        "actual_data": "reporting_month",
        "predictive_input": "row_seq",
        "reading_exports": "unnamed_0",
        "forecast_requests": "request_id",
        "forecast_tasks": "task_id",
        "forecast_archive": "reporting_month",
        "forecasts": "month_start",
        "metrics": "request_id",
        "finished_requests": "request_id",
        "run_errors": "task_id",
        "pod_forecasts": "month_start",
    }

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: dict[str, str] | None = None,
        queries: dict[str, str] | None = None,
        connections: int = 8,
    ):
        super().__init__(spark)
        self.options = {
            "url": url,
            "fetchsize": "10000",
            "batchsize": "10000",
            "preferTimestampNTZ": "true",
        }
        self.options |= options or {}
        self.queries = queries or {}
        self.connections = connections
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
        self._jdbc = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc

    def query(self, sql: str, partition_column: str | None = None) -> DataFrame:
        """Push a query down to the database, reading in parallel if given a numeric or date ``partition_column``."""
        return self._scan(f"({sql}) query_result", partition_column)

    def for_reuse(self, df: DataFrame) -> DataFrame:
        return materialize(df)

    def connection(self) -> closing:
        """Open a JDBC connection from the Spark driver, for use in a ``with`` block."""
        return closing(
            self._dialect.createConnectionFactory(self._jdbc_options("unused")).apply(
                -1
            )
        )

    def exists(self, table: str) -> bool:
        with self.connection() as connection:
            return self._jdbc.JdbcUtils.tableExists(
                connection, self._jdbc_options(table)
            )

    def _jdbc_options(self, table: str):
        return self._jdbc.JdbcOptionsInWrite(
            self.spark._jvm.PythonUtils.toScalaMap(self.options | {"dbtable": table})
        )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self.options)

    def _scan(self, relation: str, partition_column: str | None) -> DataFrame:
        reader = self._reader().option("dbtable", relation)
        if partition_column is None:
            return reader.load()
        quoted_column = self._dialect.quoteIdentifier(partition_column)
        bounds_query = f"SELECT MIN({quoted_column}) AS lowest, MAX({quoted_column}) AS highest FROM {relation}"
        lower_bound, upper_bound = self._reader().load(query=bounds_query).first()
        if lower_bound is None:
            return reader.load()
        return reader.load(
            partitionColumn=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=self.connections,
        )

    def _load(self, table: str) -> DataFrame:
        if table in self.queries:
            return self.query(self.queries[table], self.SLICE_COLUMNS.get(table))
        return self._scan(table, self.SLICE_COLUMNS.get(table))

    def _save(self, table: str, df: DataFrame) -> None:
        df.write.format("jdbc").mode("append").save(
            dbtable=table, numPartitions=self.connections, **self.options
        )
