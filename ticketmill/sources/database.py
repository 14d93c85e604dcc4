"""JDBC reads and upserts for keyed tables in a relational database.

Spark's JDBC writer cannot upsert, so executors append to a staging table in parallel, and the
database then merges those rows into the target with set-based DELETE and INSERT statements.

Collations often ignore case or trailing spaces, so keys are matched byte for byte. Each staged row
includes a hash of its key, used to split the merge into transactions of bounded size. The target
table needs no extra columns and may have been created by another application.
"""

import hashlib
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, sort_array, xxhash64
from pyspark.sql.types import StructField, StructType

from ticketmill.functions.times import truncate_to_month
from ticketmill.schemas import LONG, TEXT, schema
from ticketmill.session import is_single_process

SETTINGS_PREFIX = "spark.ticketmill.jdbc."
_KEY_HASH_COLUMN = "key_hash"


@dataclass(frozen=True)
class SqlTable:
    """A table definition: name, schema, key and an optional month column for partitioned reads.

    Key values must not be null. ``indexes`` lists the columns by which readers filter.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    month: str | None = None
    indexes: tuple[tuple[str, ...], ...] = ()


@dataclass(frozen=True)
class _Dialect:
    """Database-specific column types and SQL templates."""

    key_text: str
    text: str
    staged_text: str
    time: str
    # Expression compared in addition to plain equality to get an exact string match.
    exact: str = "{}"
    rename: str = "RENAME TABLE {} TO {}"
    has_exact_keys: bool = True

    def type_of(self, column: StructField, is_indexed: bool, staged: bool) -> str:
        if column.dataType == TEXT:
            return (
                self.key_text
                if is_indexed
                else self.staged_text if staged else self.text
            )
        type_name = column.dataType.simpleString()
        return self.time if type_name == "timestamp_ntz" else type_name.upper()


_DIALECTS = {
    # Spark sends null strings to Derby as CLOBs, which VARCHAR columns reject. Derby ignores
    # trailing spaces in comparisons, so a primary key would reject keys that differ only in those.
    "derby": _Dialect(
        "VARCHAR(32672)",
        "VARCHAR(32672)",
        "CLOB",
        "TIMESTAMP",
        "LENGTH({})",
        has_exact_keys=False,
    ),
    "mysql": _Dialect(
        "VARCHAR(700) CHARACTER SET utf8mb4 COLLATE utf8mb4_0900_bin",
        "MEDIUMTEXT CHARACTER SET utf8mb4 COLLATE utf8mb4_0900_bin",
        "MEDIUMTEXT CHARACTER SET utf8mb4 COLLATE utf8mb4_0900_bin",
        "DATETIME",
        "CAST(CONVERT({} USING utf8mb4) AS BINARY)",
    ),
    "postgresql": _Dialect(
        "TEXT", "TEXT", "TEXT", "TIMESTAMP", rename="ALTER TABLE {} RENAME TO {}"
    ),
}


@dataclass(frozen=True)
class Database:
    """A MySQL, PostgreSQL or Derby database.

    Attributes:
        url: JDBC URL.
        properties: connection properties, such as ``user`` and ``password``.
        connections: maximum number of tasks that read or write one table concurrently.
        rows_per_transaction: approximate number of rows upserted per transaction.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    rows_per_transaction: int = 500_000

    def __post_init__(self):
        if self._product not in _DIALECTS:
            raise ValueError(f"Expected a JDBC URL for one of: {', '.join(_DIALECTS)}.")

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database | None":
        """Build an instance from ``spark.ticketmill.jdbc.url``, or return ``None`` if it is unset.

        Other settings with the same prefix become connection properties.
        """
        settings = {
            name.removeprefix(SETTINGS_PREFIX): spark.conf.get(name)
            for name in spark.conf.getAll
            if name.startswith(SETTINGS_PREFIX)
        }
        return cls(spark, settings.pop("url"), settings) if "url" in settings else None

    @property
    def fingerprint(self) -> str:
        """A short hash that identifies the database without exposing its URL."""
        return hashlib.sha256(self.url.encode()).hexdigest()[:12]

    def read(self, table: SqlTable) -> DataFrame:
        """Read the table over parallel connections, with filter and projection pushdown.

        The read is partitioned by month. Dates and timestamps may be stored as ISO strings.
        """
        df = self._scan(table.name, self._periods(table))
        return df.select(
            *[col(c.name).cast(c.dataType).alias(c.name) for c in table.schema]
        )

    def has(self, table: SqlTable) -> bool:
        """Return whether the table exists."""
        with self._connect() as connection:
            return _table_exists(connection, table.name)

    def seed(self, table: SqlTable, df: DataFrame) -> None:
        """Create the table and load ``df`` into it, unless the table already exists.

        It is loaded under a temporary name and then renamed, so it is never partially seeded.
        """
        temp_table = replace(table, name=f"{table.name}_seeding")
        with self._connect() as connection:
            if not _table_exists(connection, table.name):
                self.upsert(temp_table, df)
                _execute_in_transaction(
                    connection, self._dialect.rename.format(temp_table.name, table.name)
                )

    def upsert(self, table: SqlTable, df: DataFrame) -> None:
        """Upsert ``df``, replacing whole rows by key. Keys in ``df`` must be unique.

        The table is created if it does not exist. Each key is replaced atomically, so an
        interrupted upsert is safe to retry.
        """
        staging_name = f"{table.name}_{uuid.uuid4().hex[:12]}"
        staging_table = SqlTable(
            staging_name,
            schema(table.schema, **{_KEY_HASH_COLUMN: LONG}),
            (*table.key, _KEY_HASH_COLUMN),
        )
        with self._connect() as connection:
            if not _table_exists(connection, table.name):
                _execute_in_transaction(connection, *self.create_statements(table))
            table_ddl, *index_ddls = self.create_statements(staging_table, staged=True)
            _execute_in_transaction(connection, table_ddl)
            try:
                self._stage(table, df, staging_name)
                _execute_in_transaction(connection, *index_ddls)
                num_ranges = (
                    1
                    + _count_rows(connection, staging_name) // self.rows_per_transaction
                )
                for predicate in _hash_range_predicates(num_ranges):
                    _execute_in_transaction(
                        connection,
                        *self.swap_statements(table, staging_name, predicate),
                    )
            finally:
                _execute_in_transaction(connection, f"DROP TABLE {staging_name}")

    def create_statements(self, table: SqlTable, staged: bool = False) -> list[str]:
        """Return the DDL for a table, then its indexes. ``staged`` tables allow duplicate keys."""
        has_primary_key = self._dialect.has_exact_keys and not staged
        indexed_columns = set(table.key).union(*table.indexes)
        definitions = [
            f"{column.name} {self._dialect.type_of(column, column.name in indexed_columns, staged)}"
            + (" NOT NULL" if column.name in table.key else "")
            for column in table.schema
        ]
        if has_primary_key:
            definitions.append(f"PRIMARY KEY ({', '.join(table.key)})")
        return [f"CREATE TABLE {table.name} ({', '.join(definitions)})"] + [
            f"CREATE INDEX {table.name}_{i} ON {table.name} ({', '.join(columns)})"
            for i, columns in enumerate(
                table.indexes + (() if has_primary_key else (table.key,))
            )
        ]

    def swap_statements(
        self, table: SqlTable, staging_name: str, predicate: str
    ) -> list[str]:
        """Return the DELETE and INSERT statements that upsert one hash range of staged rows.

        DISTINCT removes the duplicates staged when a task is retried after committing. Including
        the key hash stops it from collapsing rows whose keys differ only in case or spaces.
        """
        columns = table.schema
        exact_expr = self._dialect.exact.format
        join_condition = " AND ".join(
            f"{to_expr(f's.{name}')} = {to_expr(f'{table.name}.{name}')}"
            for name in table.key
            for to_expr in (
                (str, exact_expr) if columns[name].dataType == TEXT else (str,)
            )
        )
        text_type = self._dialect.text
        needs_cast = self._dialect.staged_text != text_type
        select_exprs = [
            (
                f"CAST({c.name} AS {text_type}) AS {c.name}"
                if needs_cast and c.dataType == TEXT
                else c.name
            )
            for c in columns
        ]
        column_list = ", ".join(columns.names)
        return [
            f"DELETE FROM {table.name}"
            f" WHERE EXISTS (SELECT 1 FROM {staging_name} s WHERE {join_condition} AND {predicate})",
            f"INSERT INTO {table.name} ({column_list}) SELECT {column_list}"
            f" FROM (SELECT DISTINCT {_KEY_HASH_COLUMN}, {', '.join(select_exprs)} FROM {staging_name} WHERE {predicate}) s",
        ]

    @property
    def _product(self) -> str:
        return self.url.removeprefix("jdbc:").partition(":")[0]

    @property
    def _dialect(self) -> _Dialect:
        return _DIALECTS[self._product]

    def _scan(self, source: str, predicates: list[str] | None = None) -> DataFrame:
        properties = {
            **self.properties,
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
        }
        return self.spark.read.jdbc(
            self.url, source, predicates=predicates, properties=properties
        )

    def _periods(self, table: SqlTable) -> list[str] | None:
        """Return JDBC partition predicates that split on month boundaries and cover every row."""
        month_col = table.month
        if month_col is None:
            return None
        months_df = self._scan(
            f"(SELECT DISTINCT {month_col} FROM {table.name}) months"
        )
        months = months_df.agg(
            sort_array(collect_set(truncate_to_month(month_col)))
        ).first()[0]
        bounds = [
            f"'{month}'" for month in months[:: len(months) // self.connections + 1][1:]
        ]
        if not bounds:
            return None
        ranges = [
            f"{month_col} >= {low} AND {month_col} < {high}"
            for low, high in pairwise(bounds)
        ]
        return [
            f"({month_col} < {bounds[0]} OR {month_col} IS NULL)",
            *ranges,
            f"{month_col} >= {bounds[-1]}",
        ]

    def _stage(self, table: SqlTable, df: DataFrame, staging_name: str) -> None:
        hashed_df = df.select(
            xxhash64(*table.key).alias(_KEY_HASH_COLUMN), *table.schema.names
        )
        hashed_df.repartition(self.connections, _KEY_HASH_COLUMN).sortWithinPartitions(
            _KEY_HASH_COLUMN
        ).write.jdbc(
            self.url, staging_name, "append", {**self.properties, "batchsize": "10000"}
        )

    @contextmanager
    def _connect(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary in-memory Derby database for test runs, visible only to the driver JVM."""
    if not is_single_process(spark):
        raise RuntimeError(
            f"Set {SETTINGS_PREFIX}url to a database that all executors can reach."
        )
    java = spark._jvm.java
    # Derby would otherwise leave a log file in the working directory.
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url, connections=4)
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as exc:
            # Derby reports a successful drop as an exception with this SQLSTATE.
            if exc.java_exception.getSQLState() != "08006":
                raise


def _hash_range_predicates(num_ranges: int) -> list[str]:
    """Return predicates that split the 64-bit hash space into ``num_ranges`` equal ranges."""
    bounds = [2**64 * index // num_ranges - 2**63 for index in range(num_ranges + 1)]
    return [
        f"{_KEY_HASH_COLUMN} BETWEEN {low} AND {high - 1}"
        for low, high in pairwise(bounds)
    ]


def _execute_in_transaction(connection, *sql_statements: str) -> None:
    statement = connection.createStatement()
    try:
        for sql in sql_statements:
            statement.executeUpdate(sql)
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    finally:
        statement.close()


def _count_rows(connection, table_name: str) -> int:
    statement = connection.createStatement()
    try:
        result_set = statement.executeQuery(f"SELECT COUNT(*) FROM {table_name}")
        result_set.next()
        return result_set.getLong(1)
    finally:
        statement.close()


def _table_exists(connection, table_name: str) -> bool:
    metadata = connection.getMetaData()
    stored_name = (
        table_name.upper() if metadata.storesUpperCaseIdentifiers() else table_name
    )
    tables = metadata.getTables(
        connection.getCatalog(), connection.getSchema(), stored_name, None
    )
    try:
        return tables.next()
    finally:
        tables.close()
        connection.commit()
