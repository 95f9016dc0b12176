"""Read and write database tables over JDBC, using a bounded number of connections across executors."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fleetpulse.session import is_local_mode, scratch_path
from fleetpulse.settings import Database
from fleetpulse.tables import Table

_JDBC_BATCH_OPTIONS = {"fetchsize": 10_000, "batchsize": 10_000}
_CONF_PREFIX = "spark.fleetpulse.jdbc."


class JdbcTables:
    """Tables in one database, each keyed by its first column. The JDBC driver jar must be on Spark's classpath."""

    def __init__(self, spark: SparkSession, database: Database, name_prefix: str = ""):
        self.spark = spark
        self._connections = database.connections
        self._name_prefix = name_prefix
        self._options = {
            **_JDBC_BATCH_OPTIONS,
            **database.properties,
            "url": database.url,
        }
        self._jdbc = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc

    def create_if_missing(self, table: Table) -> bool:
        """Create the table with its primary key, NOT NULL constraints and dialect types. Return True if created."""
        name = self._name_prefix + table.name
        with self._transaction() as stmt:
            if self._jdbc.JdbcUtils.tableExists(
                stmt.getConnection(), self._settings(name)
            ):
                return False
            column_defs = ", ".join(
                f"{self._quoted(field.name)} {self._type(field.type)}{' not null' * field.required}"
                for field in table.fields
            )
            stmt.execute(
                f"create table {name} ({column_defs}, primary key ({self._quoted(table.columns[0])}))"
            )
        return True

    def publish(self, table: Table, rows: DataFrame, updates: bool) -> None:
        """Atomically insert rows with new keys and, if `updates` is set, also update existing rows (upsert).

        Executors write to a staging table, where a task retried after its commit leaves duplicate rows. A single
        database transaction then deduplicates the staged rows and merges them into the target table by key.
        """
        target = self._name_prefix + table.name
        stage = f"stage_{uuid.uuid4().hex[:20]}"
        (key, *value_cols), tiebreaker = map(self._quoted, table.columns), self._quoted(
            "copy"
        )
        columns = ", ".join([key, *value_cols])
        key_match = f"{stage}.{key} = {target}.{key}"
        # Use the clock as the deduplication tiebreaker: unlike Spark's random values, it differs between task attempts.
        stage_df = table.shaped(rows).withColumn(
            "copy", expr("bigint(java_method('java.lang.System', 'nanoTime'))")
        )
        self._insert(stage, stage_df.limit(0))
        try:
            self._insert(stage, stage_df)
            with self._transaction() as stmt:
                with closing(
                    stmt.executeQuery(
                        f"select {key} from {stage} group by {key} having count(*) > 1"
                    )
                ) as rs:
                    has_duplicates = rs.next()
                if has_duplicates or updates:
                    stmt.execute(
                        f"create index {stage}_key on {stage} ({key}, {tiebreaker})"
                    )
                if has_duplicates:
                    min_query = f"select min(other.{tiebreaker}) from {stage} other where other.{key} = {stage}.{key}"
                    stmt.execute(
                        f"delete from {stage} where {tiebreaker} > ({min_query})"
                    )
                if updates:
                    set_clause = ", ".join(
                        f"{c} = (select {c} from {stage} where {key_match})"
                        for c in value_cols
                    )
                    stmt.execute(
                        f"update {target} set {set_clause} where {key} in (select {key} from {stage})"
                    )
                not_matched = f"not exists (select 1 from {target} where {key_match})"
                stmt.execute(
                    f"insert into {target} ({columns}) select {columns} from {stage} where {not_matched}"
                )
        finally:
            with self._transaction() as stmt:
                stmt.execute(f"drop table {stage}")

    def read_as_written(self, table: Table) -> DataFrame:
        """Read the table with its database schema, range-partitioned on its primary key."""
        name = self._name_prefix + table.name
        key = self._quoted(table.columns[0])
        min_key, max_key = self._load(
            dbtable=f"(select min({key}) as lo, max({key}) as hi from {name}) bounds"
        ).first()
        if min_key is None:
            return self._load(dbtable=name)
        partitioning = {
            "partitionColumn": table.columns[0],
            "lowerBound": str(min_key),
            "upperBound": str(max_key),
        }
        return self._load(dbtable=name, numPartitions=self._connections, **partitioning)

    def read(self, table: Table) -> DataFrame:
        return table.shaped(self.read_as_written(table))

    def _load(self, **options) -> DataFrame:
        return self.spark.read.format("jdbc").options(**self._options, **options).load()

    def _insert(self, table_name: str, rows: DataFrame) -> None:
        writer = rows.write.format("jdbc").mode("append")
        writer.options(
            **self._options, dbtable=table_name, numPartitions=self._connections
        ).save()

    @contextmanager
    def _transaction(self) -> Iterator:
        """Yield a JDBC statement for SQL that Spark's writer cannot issue. Everything runs in one transaction."""
        connection_factory = self._dialect.createConnectionFactory(
            self._settings("unused")
        )
        with closing(connection_factory.apply(-1)) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
                connection.commit()
            finally:
                connection.rollback()

    @cached_property
    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self._options["url"]
        )

    def _settings(self, table_name: str):
        options = {key: str(value) for key, value in self._options.items()} | {
            "dbtable": table_name
        }
        return self._jdbc.JdbcOptionsInWrite(
            self.spark._jvm.PythonUtils.toScalaMap(options)
        )

    def _quoted(self, column: str) -> str:
        return self._dialect.quoteIdentifier(column)

    def _type(self, ddl: str) -> str:
        data_type = self.spark._jvm.org.apache.spark.sql.types.DataType.fromDDL(ddl)
        return self._jdbc.JdbcUtils.getJdbcType(
            data_type, self._dialect
        ).databaseTypeDefinition()


def get_session_database(spark: SparkSession) -> Database:
    """Return the database at `spark.fleetpulse.jdbc.url`, using the other settings under that prefix as properties.

    If none is configured, local mode falls back to a new embedded Derby database in the scratch directory. Only the
    process that owns an embedded database can open it, so this fallback does not work on a cluster.
    """
    conf = spark.conf.getAll
    jdbc_conf = {
        key.removeprefix(_CONF_PREFIX): value
        for key, value in conf.items()
        if key.startswith(_CONF_PREFIX)
    }
    if jdbc_conf:
        return Database.from_mapping(jdbc_conf)
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {_CONF_PREFIX}url to a database that every executor can reach."
        )
    derby_dir = scratch_path(spark, "derby").removeprefix("file:")
    spark._jvm.System.setProperty("derby.stream.error.file", f"{derby_dir}.log")
    return Database(f"jdbc:derby:{derby_dir};create=true")
