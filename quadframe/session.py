"""Session helpers: the settings the library relies on and where it writes.

Jobs that save results write under a work folder inside the session's
``spark.checkpoint.dir``, the shared folder the cluster names for durable
intermediate data. A local session without that setting gets a fresh folder
of its own; a cluster session must set it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
}

# Settings that give tasks a bounded piece of large tables, unless the session has its
# own: files are read in pieces of 8 MB, since quads that a task groups or deals out take fifty
# times their file's size in memory, and shuffles are dealt into many partitions, of which adaptive execution
# puts small ones together, up to 16 MB: sorting and grouping hold a partition in memory,
# where it takes over twenty times as much, and spill what does not fit. Ranges are found from
# few samples each, since these go to the driver and large tables have many ranges.
PIECES_CONF = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "400",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.execution.rangeExchange.sampleSizePerPartition": "20",
}


# Settings fixed when the Spark context starts: remove checkpoint files once
# no DataFrame refers to them, so lineage cuts do not pile up in the shared folder.
CONTEXT_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the operators assume (UTC, AQE, Arrow)."""
    own = spark.conf.getAll
    for k, v in {**{k: v for k, v in PIECES_CONF.items() if k not in own}, **RECOMMENDED_CONF}.items():
        spark.conf.set(k, v)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "quadframe") -> SparkSession:
    """A local session for tests and single-machine runs."""
    b = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for k, v in {**PIECES_CONF, **RECOMMENDED_CONF, **CONTEXT_CONF}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets its own."""
    d = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = _LOCAL_CHECKPOINT.get(id(spark.sparkContext))
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running write jobs")
        d = tempfile.mkdtemp(prefix="quadframe-ckpt-")
        _LOCAL_CHECKPOINT[id(spark.sparkContext)] = d
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d


_LOCAL_CHECKPOINT: dict[int, str] = {}


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint folder for one job's output."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "quadframe-work", f"{name}-{uuid.uuid4().hex[:12]}")


def save_as(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder and open it as the saved view ``name``.

    The view always shows the latest output; the folders of earlier ones stay."""
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return open_as(spark, path, name)


def open_as(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Open a Parquet folder as the saved view ``name``."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
    return spark.table(name)


def _file_status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    fs, p = _file_status(spark, path)
    return bool(fs.exists(p))


def qualified(spark: SparkSession, path: str) -> str:
    """A path with its file system, the same wherever the driver was started."""
    fs, p = _file_status(spark, path)
    return fs.makeQualified(p).toString()


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """The folders directly in ``path``, by name; none if it is missing."""
    fs, p = _file_status(spark, path)
    found = fs.listStatus(p) if fs.exists(p) else []
    return sorted(f.getPath().toString() for f in found if f.isDirectory())


def write_marker(spark: SparkSession, path: str) -> None:
    """An empty file."""
    fs, p = _file_status(spark, path)
    fs.create(p, True).close()


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _file_status(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the session's task slots when the input has
    fewer partitions than slots (a few large files or row groups), so per-row
    parsing uses every core. Inputs with enough splits are left as they are,
    which avoids a shuffle of raw text on a large cluster."""
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def fresh_table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


_SHIPPED: set[int] = set()


def ship_to_executors(spark: SparkSession) -> None:
    """Make this package importable in Spark's Python workers, once per context.

    Jobs that run Python in tasks (document parsing, result framing) need the
    package on the executors. Where it is not installed, the driver zips it
    and ``addPyFile`` sends it, the same as passing it to ``--py-files``."""
    import importlib.util
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    name = os.path.basename(package)
    if not sc.parallelize([name], 1).map(lambda n: importlib.util.find_spec(n) is not None).first():
        archive = os.path.join(tempfile.mkdtemp(prefix="quadframe-lib-"), "quadframe.zip")
        with zipfile.ZipFile(archive, "w") as z:
            for root, _, files in os.walk(package):
                for f in files:
                    if f.endswith(".py"):
                        full = os.path.join(root, f)
                        z.write(full, os.path.relpath(full, os.path.dirname(package)))
        sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
