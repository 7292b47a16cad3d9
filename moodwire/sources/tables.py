"""Reading the input tables and writing the four result tables.

The batch analysis, the stream and the reports share one store: a folder with a
Parquet folder per table, partitioned by `day`, the UTC date of `process_time`,
and `source`, which names the writer. The batch analysis replaces whole batches:
the rows of every process time being written replace the stored rows of that
process time, and only the partitions they touch are rewritten (Spark's dynamic
partition overwrite). A stream writes one source per micro-batch. So running
either again leaves a table unchanged, never doubles rows and never touches the
rows of the other.

Compaction writes a new version of all four tables beside the old one and puts
it in place with one rename; readers and writers use the latest version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodwire.functions.timefn import utc_day

RESULT_SCHEMAS: dict[str, T.StructType] = {
    "sentiments": T.StructType([
        T.StructField("process_time", T.TimestampType()),
        T.StructField("status_time", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("sentiment", T.StringType())]),
    "hashtags": T.StructType([
        T.StructField("process_time", T.TimestampType()),
        T.StructField("status_time", T.TimestampType()),
        T.StructField("hashtag", T.StringType())]),
    "terms": T.StructType([
        T.StructField("process_time", T.TimestampType()),
        T.StructField("status_time", T.TimestampType()),
        T.StructField("term", T.StringType())]),
    "batches": T.StructType([
        T.StructField("process_time", T.TimestampType()),
        T.StructField("status_count", T.LongType())]),
}
RESULT_TABLES = ("sentiments", "hashtags", "terms", "batches")
PARTITION_COLUMN = "day"
SOURCE_COLUMN = "source"
BATCH_SOURCE = "batch"
COMPACTED_STREAM_SOURCE = "stream"
VERSION_PREFIX = "version-"


def table_path(tables_dir: str, name: str) -> str:
    """Path of an input table stored as `<dir>/<name>.parquet`."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`), also
    registered as the SparkContext checkpoint folder. When the setting is
    unset, a local session uses a folder under the SQL warehouse; on a cluster
    that folder could be local to one machine, so an error is raised."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    base = spark.conf.get("spark.checkpoint.dir", None) or (current.get() if current.isDefined() else None)
    if not base:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = f"{warehouse.rstrip('/')}/_moodwire_checkpoints"
    if not current.isDefined():
        sc.setCheckpointDir(base)
    return base


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for intermediate and output tables under the shared
    checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/moodwire/{purpose}-{uuid.uuid4().hex[:12]}"


def create_tables(spark: SparkSession, target: str) -> None:
    """Create the four empty, typed result tables (no-op for existing ones)."""
    for name in RESULT_TABLES:
        path = result_path(spark, target, name)
        if not path_exists(spark, path):
            spark.createDataFrame([], _stored_schema(name)).write.partitionBy(
                PARTITION_COLUMN, SOURCE_COLUMN).parquet(path)


def _stored_schema(name: str) -> T.StructType:
    return T.StructType(RESULT_SCHEMAS[name].fields + [T.StructField(PARTITION_COLUMN, T.DateType()),
                                                       T.StructField(SOURCE_COLUMN, T.StringType())])


def file_system(spark: SparkSession, path: str):
    """Hadoop path of `path` and the file system that holds it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = file_system(spark, path)
    return fs.exists(p)


def replace_file(spark: SparkSession, path: str, text: str) -> None:
    """Put a text file in place of the one at `path`, if any, with one rename, so
    that readers find the old text or the whole new one."""
    target, fs = file_system(spark, path)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    fresh = hadoop.Path(f"{path}.{uuid.uuid4().hex[:12]}")
    out = fs.create(fresh)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(fs.makeQualified(fresh), fs.makeQualified(target), overwrite)


def _latest_version(spark: SparkSession, target: str) -> int:
    """Number of the latest compacted version of a store; 0 before the first."""
    p, fs = file_system(spark, target)
    names = [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []
    return max([int(n.removeprefix(VERSION_PREFIX)) for n in names if n.startswith(VERSION_PREFIX)], default=0)


def _version_path(target: str, version: int) -> str:
    root = target.rstrip("/")
    return f"{root}/{VERSION_PREFIX}{version}" if version else root


def result_path(spark: SparkSession, target: str, name: str) -> str:
    """Folder of a result table in the latest version of the store."""
    return f"{_version_path(target, _latest_version(spark, target))}/{name}"


def read_result(spark: SparkSession, target: str, name: str, extra: str | None = None) -> DataFrame:
    """Read a stored result table (all days and sources), without the partition
    columns. `extra` declares further columns that its writer stored. A table
    that was never written is empty."""
    schema = _stored_schema(name)
    if extra:
        schema = T.StructType(T.StructType.fromDDL(extra).fields + schema.fields)
    return _stored_rows(spark, result_path(spark, target, name), schema).drop(PARTITION_COLUMN, SOURCE_COLUMN)


def _stored_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    rows = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    return rows.where("process_time is not null")


def replace_batches(spark: SparkSession, rows: DataFrame, target: str, name: str,
                    batches: DataFrame | None = None, any_source: bool = False) -> None:
    """Upsert whole batches: stored rows whose process_time occurs in `batches`
    (by default in `rows`) are replaced by `rows`; other stored rows are kept
    with their repeats. A batch that has no rows this time thus loses its old
    ones, provided that `batches` lists it. Rows that a stream wrote are replaced
    only with `any_source`.

    Only the partitions holding a replaced or new process time are rewritten.
    Their merged rows are checkpointed (cutting the read of the files about to
    be replaced) and written with dynamic partition overwrite."""
    path = result_path(spark, target, name)
    parts = [PARTITION_COLUMN, SOURCE_COLUMN]
    cols = list(RESULT_SCHEMAS[name].fieldNames())
    new = rows.select(*cols, utc_day("process_time").alias(PARTITION_COLUMN),
                      F.lit(BATCH_SOURCE).alias(SOURCE_COLUMN))
    checkpoint_root(spark)
    if path_exists(spark, path):
        stored = spark.read.schema(_stored_schema(name)).parquet(path).where("process_time is not null")
        if not any_source:
            stored = stored.where(F.col(SOURCE_COLUMN) == BATCH_SOURCE)
        keys = (rows if batches is None else batches).select(
            "process_time", utc_day("process_time").alias(PARTITION_COLUMN)).distinct()
        touched = (stored.join(keys, ["process_time", PARTITION_COLUMN], "left_semi").select(*parts)
                   .unionByName(keys.select(PARTITION_COLUMN, F.lit(BATCH_SOURCE).alias(SOURCE_COLUMN)))
                   .distinct())
        # Stored rows of the touched partitions, minus the batches being replaced.
        kept = (stored.join(touched, parts, "left_semi")
                .join(keys, ["process_time", PARTITION_COLUMN], "left_anti"))
        # A row without a process time, which readers skip, makes sure that an emptied partition is rewritten.
        blank = touched.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in RESULT_SCHEMAS[name]], *parts)
        merged = kept.select(*cols, *parts).unionByName(new).unionByName(blank).checkpoint(eager=True)
    else:
        merged = new
    _write_parts(merged, path, cols)


def _write_parts(rows: DataFrame, path: str, cols: list[str], **options: int) -> None:
    """Replace the partitions that `rows` holds. Ranges of (day, process_time,
    row hash) keep each file inside one day or few, and split a large day, or a
    single large batch, over several tasks."""
    (rows.repartitionByRange(PARTITION_COLUMN, SOURCE_COLUMN, "process_time", F.xxhash64(*cols))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**options)
     .partitionBy(PARTITION_COLUMN, SOURCE_COLUMN).parquet(path))


def write_source(rows: DataFrame, target: str, name: str, source: str) -> None:
    """Store the rows of one micro-batch as a source of its own, replacing what
    an earlier attempt at the same micro-batch left. Other sources stay."""
    (rows.withColumns({PARTITION_COLUMN: utc_day("process_time"), SOURCE_COLUMN: F.lit(source)})
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION_COLUMN, SOURCE_COLUMN).parquet(result_path(rows.sparkSession, target, name)))


def compact_store(spark: SparkSession, target: str, file_rows: int = 5_000_000) -> str:
    """Rewrite the four tables of a store in few large files per day and return
    the folder of the new version.

    The new version is complete before one rename puts it in place, so a reader
    finds all old files or all new ones. Writers must pause meanwhile: if the
    old files change during compaction, an error is raised and the old version
    stays. Old versions are left for running readers; delete them when none
    needs them any more."""
    version = _latest_version(spark, target)
    old = _version_path(target, version)

    def files() -> list[int]:
        sizes = []
        for name in RESULT_TABLES:
            p, fs = file_system(spark, f"{old}/{name}")
            summary = fs.getContentSummary(p) if fs.exists(p) else None
            sizes += [summary.getFileCount(), summary.getLength()] if summary else [0, 0]
        return sizes

    before = files()
    staging = f"{target.rstrip('/')}/_compacting-{uuid.uuid4().hex[:12]}"
    for name in RESULT_TABLES:
        # Rows of all micro-batches come together, apart from those that a batch run may replace.
        rows = _stored_rows(spark, f"{old}/{name}", _stored_schema(name)).withColumn(
            SOURCE_COLUMN, F.when(F.col(SOURCE_COLUMN) == BATCH_SOURCE, BATCH_SOURCE).otherwise(COMPACTED_STREAM_SOURCE))
        _write_parts(rows, f"{staging}/{name}", list(RESULT_SCHEMAS[name].fieldNames()), maxRecordsPerFile=file_rows)
    if files() != before:
        raise RuntimeError(f"{old} changed during compaction; pause its writers and compact again")
    new = _version_path(target, version + 1)
    src, fs = file_system(spark, staging)
    if not fs.rename(src, file_system(spark, new)[0]):
        raise RuntimeError(f"could not put {new} in place")
    return new


def write_rejects(rejects: DataFrame, path: str, source: str | None = None) -> None:
    """Add rejected input rows (offset, arrival time, reason, raw value) to a
    quarantine partitioned by reason and source. Rows that are already there are
    not added again, so repeating an input changes nothing and another input
    keeps what earlier ones left. With `source`, which names a micro-batch or an
    input, only the rows of that source are replaced, equal ones all stay, and no stored row is read."""
    parts = ["reason", SOURCE_COLUMN]
    if source is not None:
        (rejects.withColumn(SOURCE_COLUMN, F.lit(source)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path))
        return
    spark = rejects.sparkSession
    new = rejects.distinct()
    if path_exists(spark, path):
        schema = T.StructType([*rejects.schema.fields, T.StructField(SOURCE_COLUMN, T.StringType())])
        new = rejects.subtract(spark.read.schema(schema).parquet(path).select(*rejects.columns))
    new.withColumn(SOURCE_COLUMN, F.lit(BATCH_SOURCE)).write.mode("append").partitionBy(*parts).parquet(path)


# ---------------------------------------------------------------- JDBC

def append_jdbc(df: DataFrame, url: str, table: str, *, properties: dict[str, str] | None = None,
                string_width: int | None = None, max_connections: int = 16,
                batch_size: int = 10_000) -> None:
    """Append rows to a JDBC table, creating it when missing.

    Strings are stored unbounded by default (the dialect's text type, such as
    CLOB); `string_width` makes them VARCHAR(n) instead. At most
    `max_connections` tasks insert at once (Spark coalesces to that many
    partitions), so a large table does not open one connection per partition.
    A failed insert raises and fails the job."""
    writer = (df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
              .option("numPartitions", str(max_connections)).option("batchsize", str(batch_size)))
    if string_width is not None:
        types = ", ".join(f"{f.name} VARCHAR({string_width})" for f in df.schema.fields
                          if isinstance(f.dataType, T.StringType))
        if types:
            writer = writer.option("createTableColumnTypes", types)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def read_jdbc(spark: SparkSession, url: str, table: str, *,
              properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a JDBC table, optionally split into parallel range reads."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(num_partitions)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def execute_jdbc(spark: SparkSession, url: str, statement: str, table: str, column: str, other: str, *,
                 properties: dict[str, str] | None = None) -> None:
    """Run one statement in the database, with the table, a column (quoted as
    the database wants it) and a second table filled in."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    quoted = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(column)
    connection = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        connection.createStatement().executeUpdate(statement.format(table, quoted, other))
    finally:
        connection.close()


def spread(df: DataFrame) -> DataFrame:
    """Spread an input with fewer partitions than the cluster has cores over
    all of them, before CPU-heavy per-row work (JSON parsing, cleaning,
    scoring). A large input already arrives in many file splits and is
    returned unchanged, so it never pays for an extra shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
