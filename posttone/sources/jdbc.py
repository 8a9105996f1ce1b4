"""The relational ``posts`` table, written and read over JDBC.

The table is created with ``id`` as primary key, a text that can't be null,
length limits of user names and labels, and the time of the insert as default of
``ingested_at``.  Column names are quoted and in lower case, so queries quote
them too.  It keeps one row per id: stored ids are read (one column, in parallel
ranges) and anti-joined away before each append, so appending the same rows twice
adds nothing.  Databases without array columns get ``tokens`` as JSON text, which
reads back to the same list.  Credentials come only from arguments.

:class:`PostsDatabase` has the methods of the stored parquet table that
ingestion uses, so batches and streams can write to either.
"""

from __future__ import annotations

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posttone.schemas import POST_COLUMNS

APPEND_ATTEMPTS = 3


@dataclass
class JdbcTarget:
    url: str
    table: str = "posts"
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    tokens_as_json: bool = True
    batch_size: int = 1000
    num_partitions: int = 8

    def properties(self) -> dict[str, str]:
        props: dict[str, str] = {}
        if self.user is not None:
            props["user"] = self.user
        if self.password is not None:
            props["password"] = self.password
        if self.driver:
            props["driver"] = self.driver
        return props


def embedded(folder: str) -> JdbcTarget:
    """A database in a local folder that only this process sees, to try things out."""
    return JdbcTarget(
        url=f"jdbc:derby:{folder.removeprefix('file:')}/db;create=true", driver="org.apache.derby.jdbc.EmbeddedDriver"
    )


def _reader(spark: SparkSession, target: JdbcTarget, query: str):
    r = spark.read.format("jdbc").option("url", target.url).option("query", query)
    for k, v in target.properties().items():
        r = r.option(k, v)
    return r


def table_exists(spark: SparkSession, target: JdbcTarget) -> bool:
    try:
        _reader(spark, target, f'SELECT "id" FROM {target.table}').load()  # resolves the query
        return True
    except Exception as err:  # the JDBC driver reports a missing table
        text = str(err).lower()
        if "does not exist" in text or "not found" in text or "no such table" in text:
            return False
        raise


def table_statements(target: JdbcTarget) -> list[str]:
    """The statements that create the table, its indexes and the view of its label summary."""
    postgres = target.url.startswith("jdbc:postgresql:")
    text, moment = ("TEXT", "TIMESTAMPTZ") if postgres else ("CLOB", "TIMESTAMP")

    def short(name: str, length: int) -> str:
        # Elsewhere Spark sends a null string as CLOB, which VARCHAR columns refuse.
        return f"VARCHAR({length})" if postgres else f'CLOB CHECK (LENGTH("{name}") <= {length})'

    columns = {
        "id": "BIGINT NOT NULL PRIMARY KEY",
        "text": f"{text} NOT NULL",
        "clean_text": text,
        "tokens": text if target.tokens_as_json else "TEXT[]",
        "username": short("username", 64),
        "timestamp": moment,
        "like_count": "BIGINT",
        "retweet_count": "BIGINT",
        "polarity": "DOUBLE PRECISION",
        "subjectivity": "DOUBLE PRECISION",
        "label": "VARCHAR(16)",
        "ingested_at": f"{moment} DEFAULT CURRENT_TIMESTAMP",
    }
    listed = ", ".join(f'"{name}" {kind}' for name, kind in columns.items())
    indexes = [
        f'CREATE INDEX {target.table.replace(".", "_")}_{name} ON {target.table} ("{name}")'
        for name in ("timestamp", "label")
    ]
    # Polarity has four decimals, so sums of whole numbers give the exact mean.
    sums = (
        f'SELECT "label", COUNT(*) AS "total", SUM(FLOOR("polarity" * 10000 + 0.5)) AS "units" '
        f'FROM {target.table} GROUP BY "label"'
    )
    mean = 'SIGN("units") * FLOOR(ABS("units") / "total" + 0.5) / 10000'
    view = f'CREATE VIEW {target.table}_summary AS SELECT "label", "total", {mean} AS "avg_polarity" FROM ({sums}) AS sums'
    return [f"CREATE TABLE {target.table} ({listed})", *indexes, view]


def create_table(spark: SparkSession, target: JdbcTarget) -> None:
    """Create the table with its constraints."""
    jvm = spark.sparkContext._jvm
    if target.driver:
        jvm.java.lang.Class.forName(target.driver)
    properties = jvm.java.util.Properties()
    for key, value in target.properties().items():
        properties.setProperty(key, value)
    connection = jvm.java.sql.DriverManager.getConnection(target.url, properties)
    try:
        statement = connection.createStatement()
        for sql in table_statements(target):
            statement.execute(sql)
    finally:
        connection.close()


def to_rows(posts: DataFrame, tokens_as_json: bool) -> DataFrame:
    """Posts in the column layout written to the database."""
    tokens = F.to_json(F.col("tokens")) if tokens_as_json else F.col("tokens")
    return posts.select(*[tokens.alias(c) if c == "tokens" else F.col(c) for c in POST_COLUMNS])


class PostsDatabase:
    """The relational table as a store of posts; the first write of an id wins."""

    def __init__(self, spark: SparkSession, target: JdbcTarget):
        self.spark = spark
        self.target = target

    def read(self) -> DataFrame:
        return read_posts(self.spark, self.target, self.target.num_partitions)

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Rows whose id is not stored yet."""
        if not table_exists(self.spark, self.target):
            return rows
        stored = read_table(self.spark, self.target, self.target.num_partitions)
        return rows.join(stored.select("id"), "id", "left_anti")

    def append_unseen(self, rows: DataFrame) -> int:
        """Append posts with unseen ids in JDBC batches; returns how many.

        A task that is lost after its rows were committed runs again and meets
        the primary key.  The append then starts anew with the ids still missing.
        """
        if not table_exists(self.spark, self.target):
            create_table(self.spark, self.target)
        added = None
        for attempt in range(1, APPEND_ATTEMPTS + 1):
            new = self.unseen(rows).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                count = new.count()
                added = count if added is None else added
                if count:
                    self._insert(new)
                return added
            except Py4JJavaError:
                if attempt == APPEND_ATTEMPTS:
                    raise
            finally:
                new.unpersist()

    def _insert(self, posts: DataFrame) -> None:
        target = self.target
        (
            to_rows(posts, target.tokens_as_json)
            .repartition(target.num_partitions)
            .write.format("jdbc")
            .mode("append")
            .option("url", target.url)
            .option("dbtable", target.table)
            .option("batchsize", str(target.batch_size))
            .option("numPartitions", str(target.num_partitions))
            .options(**target.properties())
            .save()
        )


def read_summary(spark: SparkSession, target: JdbcTarget) -> DataFrame:
    """Posts and mean polarity of each label, from the database's view."""
    return _reader(spark, target, f'SELECT "label", "total", "avg_polarity" FROM {target.table}_summary').load()


def append_posts(posts: DataFrame, target: JdbcTarget) -> int:
    """Append posts whose id is not stored yet; returns how many."""
    return PostsDatabase(posts.sparkSession, target).append_unseen(posts)


def read_table(spark: SparkSession, target: JdbcTarget, partitions: int | None = None) -> DataFrame:
    """The raw table; with ``partitions``, read in id ranges in parallel."""
    if not partitions:
        return _reader(spark, target, f"SELECT * FROM {target.table}").load()
    bounds = _reader(
        spark, target, f'SELECT MIN("id") AS lo, MAX("id") AS hi FROM {target.table}'
    ).load().toDF("lo", "hi").first()
    if bounds["lo"] is None:
        return _reader(spark, target, f"SELECT * FROM {target.table}").load()
    r = (
        spark.read.format("jdbc")
        .option("url", target.url)
        .option("dbtable", target.table)
        .option("partitionColumn", '"id"')
        .option("lowerBound", str(bounds["lo"]))
        .option("upperBound", str(int(bounds["hi"]) + 1))
        .option("numPartitions", str(partitions))
    )
    for k, v in target.properties().items():
        r = r.option(k, v)
    return r.load()


def read_posts(spark: SparkSession, target: JdbcTarget, partitions: int | None = None) -> DataFrame:
    """The table read back with the stored posts schema.

    ``partitions`` splits the read into id ranges read in parallel, for
    large tables.
    """
    df = read_table(spark, target, partitions)
    df = df.toDF(*[c.lower() for c in df.columns])
    tokens = (
        F.from_json(F.col("tokens"), T.ArrayType(T.StringType()))
        if target.tokens_as_json
        else F.col("tokens")
    )
    return df.select(
        F.col("id").cast("bigint").alias("id"),
        F.col("text").cast("string").alias("text"),
        F.col("clean_text").cast("string").alias("clean_text"),
        tokens.alias("tokens"),
        F.col("username").cast("string").alias("username"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
        F.col("like_count").cast("bigint").alias("like_count"),
        F.col("retweet_count").cast("bigint").alias("retweet_count"),
        F.col("polarity").cast("double").alias("polarity"),
        F.col("subjectivity").cast("double").alias("subjectivity"),
        F.col("label").cast("string").alias("label"),
        F.col("ingested_at").cast("timestamp").alias("ingested_at"),
    )
