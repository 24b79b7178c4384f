"""The watched folder as a stream of text lines with their file names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

LINE_SCHEMA = StructType([StructField("value", StringType())])

#: What a feed query needs of its session, unless the user's session says otherwise.
STREAM_SETTINGS = {
    # Batches keep small results and use them several times; each use then takes few tasks, not one per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A batch of many small files is listed at once, not by a Spark task per file that sends its entry to the driver.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000000",
}


def stream_session(spark: SparkSession, settings: dict[str, str] | None = None) -> SparkSession:
    """A session for a feed query: that of the user with :data:`STREAM_SETTINGS`, and with ``settings`` whatever the user's says.

    The user's own session is left as it is.
    """
    session = spark.newSession()
    inherited = session.conf.getAll
    for name, value in {**STREAM_SETTINGS, **spark.conf.getAll, **(settings or {})}.items():
        if inherited.get(name) != value:
            session.conf.set(name, value)
    return session


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def qualified_root(spark: SparkSession, path: str) -> str:
    """The folder as Spark names its files: a fully qualified URI without a trailing slash."""
    hpath, fs = hadoop_path(spark, path)
    return str(fs.makeQualified(hpath).toString()).rstrip("/")


def folder_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = hadoop_path(spark, path)
    return fs.exists(hpath)


def partition_numbers(spark: SparkSession, path: str, by: str) -> set[int]:
    """The values of the ``by=value`` folders in ``path``, from one listing; none if it does not exist."""
    hpath, fs = hadoop_path(spark, path)
    names = [f.getPath().getName() for f in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return {int(name.removeprefix(f"{by}=")) for name in names if name.startswith(f"{by}=")}


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create the watched folder if it does not exist yet, so a query can start before the first delivery."""
    hpath, fs = hadoop_path(spark, path)
    if not fs.exists(hpath):
        fs.mkdirs(hpath)


def relative_name(file_path: Column, root_uri: str) -> Column:
    """A file's path inside the watched folder, decoded from the URI Spark reports."""
    prefix = root_uri + "/"
    encoded = F.substring(file_path, len(prefix) + 1, 1 << 30)
    # A URI leaves '+' as is, but url_decode would read it as a space.
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def with_file_name(lines: DataFrame, root_uri: str) -> DataFrame:
    return lines.select(relative_name(F.col("_metadata.file_path"), root_uri).alias("file_name"), "value")


def feed_stream(
    spark: SparkSession, watch_dir: str, max_files_per_trigger: int | None = None, settings: dict[str, str] | None = None
) -> DataFrame:
    """Every line of every file that lands in ``watch_dir`` (sub-folders included), once.

    The schema is declared, so no file is read to infer it.  Files already
    in the folder when the query first starts are read too.  The query gets
    a session of its own, see :func:`stream_session`.
    """
    ensure_folder(spark, watch_dir)
    reader = stream_session(spark, settings).readStream.schema(LINE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.text(watch_dir)
    return with_file_name(lines, qualified_root(spark, watch_dir))


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file below ``folder`` as a batch table: file_name, value.

    Blank lines are kept as empty strings; empty files give no rows.
    """
    lines = spark.read.schema(LINE_SCHEMA).option("recursiveFileLookup", "true").text(folder)
    return with_file_name(lines, qualified_root(spark, folder))

