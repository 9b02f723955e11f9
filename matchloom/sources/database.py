"""Atomically replace a set of related tables in a relational database over JDBC."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from matchloom.session import is_local
from matchloom.sources.filesystem import Location
from matchloom.sources.workspace import make_unique_path


class _Dialect(NamedTuple):
    text: str
    key_text: str
    timestamp: str
    rename: str
    natural_case: Callable[[str], str] = str.lower


# SQL dialects of the supported databases, keyed by JDBC subprotocol.
_DIALECTS = {
    "derby": _Dialect(
        "CLOB", "VARCHAR(8000)", "TIMESTAMP", "RENAME TABLE {} TO {}", str.upper
    ),
    "postgresql": _Dialect("TEXT", "TEXT", "TIMESTAMP", "ALTER TABLE {} RENAME TO {}"),
    "sqlserver": _Dialect(
        "NVARCHAR(MAX)",
        "NVARCHAR(440) COLLATE Latin1_General_BIN2",
        "DATETIME2",
        "EXEC sp_rename '{}', '{}'",
    ),
}

_SETTINGS_PREFIX = "spark.matchloom.database."
_STAGING_ATTEMPTS = 3
# Derby signals a clean shutdown by raising an exception with this SQL state.
_SHUTDOWN_SQL_STATE = "08006"


@dataclass(frozen=True)
class DatabaseTable:
    """A table to publish, unique on ``key``. ``foreign_keys`` maps columns to the parent table."""

    name: str
    rows: DataFrame
    key: Sequence[str]
    foreign_keys: Mapping[tuple[str, ...], str] = field(default_factory=dict)

    @property
    def staging_name(self) -> str:
        return f"{self.name}_Staging"


@dataclass(frozen=True)
class Database:
    """A Derby, PostgreSQL or SQL Server database that every executor can reach."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """Return the database that ``spark.matchloom.database.url`` names, if that is set.

        Other settings under that prefix, such as user and password, become JDBC properties.
        """
        options = {
            name.removeprefix(_SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(_SETTINGS_PREFIX)
        }
        return cls(spark, options.pop("url"), options) if "url" in options else None

    def replace_tables(self, tables: Sequence[DatabaseTable]) -> None:
        """Create or replace ``tables``, ordered parents first, with their primary and foreign keys.

        Executors load staging tables, which is fastest without indexes. A single transaction then
        swaps them in and adds the constraints. Readers therefore see a consistent version of all
        tables, and a run that is interrupted or violates a constraint changes nothing.
        """
        for table in tables:
            self._stage(table)
        existing_names = [
            table.name for table in reversed(tables) if self.has_table(table.name)
        ]
        statements = [f"DROP TABLE {name}" for name in existing_names]
        for table in tables:
            alter_sql = f"ALTER TABLE {table.name} ADD"
            statements.append(
                self._dialect().rename.format(table.staging_name, table.name)
            )
            statements.append(f"{alter_sql} PRIMARY KEY ({self._quoted(*table.key)})")
            for key, parent in table.foreign_keys.items():
                statements.append(
                    f"{alter_sql} FOREIGN KEY ({self._quoted(*key)}) REFERENCES {parent}"
                )
        self.execute(*statements)

    def append(self, table_name: str, df: DataFrame) -> None:
        writer = df.write.option("numPartitions", self.max_connections)
        writer.jdbc(self.url, table_name, "append", dict(self.properties))

    def count(self, table_name: str, condition: str = "1 = 1") -> int:
        """Count the rows that match a SQL ``condition``, running the query in the database."""
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            result = statement.executeQuery(
                f"SELECT COUNT(*) FROM {table_name} WHERE {condition}"
            )
            result.next()
            return result.getLong(1)

    def read(self, table_name: str) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, table_name, properties=dict(self.properties)
        )

    def has_table(self, name: str) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            if metadata.storesUpperCaseIdentifiers():
                name = name.upper()
            elif metadata.storesLowerCaseIdentifiers():
                name = name.lower()
            pattern = name.replace("_", metadata.getSearchStringEscape() + "_")
            with closing(
                metadata.getTables(None, connection.getSchema(), pattern, None)
            ) as result:
                return result.next()

    def execute(self, *statements: str) -> None:
        """Run SQL statements in a single transaction."""
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    statement.executeUpdate(sql)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _connection(self) -> closing:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return closing(java.sql.DriverManager.getConnection(self.url, properties))

    def _dialect(self) -> _Dialect:
        subprotocol = self.url.split(":")[1]
        if subprotocol not in _DIALECTS:
            raise ValueError(
                f"cannot publish to {subprotocol}; choose one of {sorted(_DIALECTS)}"
            )
        return _DIALECTS[subprotocol]

    def _stage(self, table: DatabaseTable) -> None:
        """Load the table's rows into a new staging table and validate the row count.

        Each task commits atomically, but if its executor is lost right after the commit, the task
        is retried and inserts duplicates. The row count detects this, and the load is retried.
        """
        name = table.staging_name
        n_rows = table.rows.count()
        for _ in range(_STAGING_ATTEMPTS):
            if self.has_table(name):
                self.execute(f"DROP TABLE {name}")
            self.execute(f"CREATE TABLE {name} ({self._columns(table)})")
            self.append(name, table.rows)
            if self.count(name) == n_rows:
                return
        raise RuntimeError(
            f"{name} does not hold exactly the {n_rows} rows written to it"
        )

    def _quoted(self, *columns: str) -> str:
        """Join column names with commas, quoted because some, such as year, are reserved words."""
        return ", ".join(f'"{self._dialect().natural_case(name)}"' for name in columns)

    def _columns(self, table: DatabaseTable) -> str:
        dialect = self._dialect()

        def build_column_ddl(name: str, spark_type: str) -> str:
            is_key = name in table.key
            text_type = dialect.key_text if is_key else dialect.text
            sql_types = {"string": text_type, "timestamp_ntz": dialect.timestamp}
            ddl = f"{self._quoted(name)} {sql_types.get(spark_type, spark_type)}"
            return f"{ddl} NOT NULL" if is_key else ddl

        return ", ".join(
            build_column_ddl(name, spark_type) for name, spark_type in table.rows.dtypes
        )


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Open a new embedded Derby database in the driver JVM, with no server or port.

    Other processes cannot access it, so it only works in local mode.
    """
    db_uri = urlsplit(Location(spark, make_unique_path(spark, "database")).full_path())
    if not is_local(spark) or db_uri.scheme != "file":
        raise ValueError(
            "a cluster cannot reach an embedded database; pass a Database instead"
        )
    log_file = f"{db_uri.path}/derby.log"
    Location(spark, log_file).touch()
    spark._jvm.java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.file", log_file
    )
    url = f"jdbc:derby:{db_uri.path}/warehouse"
    Database(spark, f"{url};create=true").execute()
    try:
        yield Database(spark, url)
    finally:
        try:
            Database(spark, f"{url};shutdown=true").execute()
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _SHUTDOWN_SQL_STATE:
                raise
