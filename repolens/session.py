"""Session construction and the shared working folder.

Jobs that write intermediate tables (walk levels, stream checkpoints, fitted
models) put them under the folder the cluster names in ``spark.checkpoint.dir``.
That folder must be on shared storage; the library never falls back to a
machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Parsing JSON bodies costs far more CPU than their byte size suggests:
    # let AQE keep small shuffle partitions (16 KB instead of 1 MB) so a few
    # megabytes of responses still spread over all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # A repeated JSON key is valid; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "repolens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    UTC session time matters: every elapsed-day and calendar-day feature is
    defined in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: writing lineage cuts or stream state to
    a machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store prefix) before running this job")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/repolens/{job}/{uuid.uuid4().hex}"


def store(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a fresh folder of ``job`` and read it back.

    Cuts lineage with files that every executor can reach, so a lost executor
    costs no recomputation, and gives the optimizer a real size for joins.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def output_folder(spark: SparkSession, job: str) -> str:
    """A new version folder for the output of ``job``.

    Outputs live under ``spark.repolens.output.dir``, or ``output`` under the
    checkpoint root where that is not set. Each run adds a version and the
    newest complete one counts, see :func:`latest_output`: a reader never sees
    half a table, and earlier results stay until someone expires them.
    """
    return f"{_output_root(spark)}/{job}/version={time.time_ns():020d}"


def _output_root(spark: SparkSession) -> str:
    return (spark.conf.get("spark.repolens.output.dir", None) or f"{checkpoint_root(spark)}/repolens/output").rstrip("/")


def error_table(spark: SparkSession) -> str:
    """Folder of the fetch errors that all crawl jobs add to."""
    return f"{_output_root(spark)}/fetch_errors"


def complete_copies(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a glob pattern whose write finished, by name."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().getParent().toString() for f in found or [])


def latest_output(spark: SparkSession, job: str, table: str) -> str:
    """Path of the newest complete version of a table that ``job`` wrote."""
    versions = complete_copies(spark, f"{_output_root(spark)}/{job}/version=*/{table}")
    if not versions:
        raise FileNotFoundError(f"{job} has not written {table} yet")
    return versions[-1]


def store_once(df: DataFrame, path: str) -> DataFrame:
    """The complete copy of a table under ``path``, written now if there is
    none. A write that was cut off is ignored, not removed."""
    spark = df.sparkSession
    if not complete_copies(spark, f"{path}/copy=*"):
        df.write.parquet(f"{path}/copy={uuid.uuid4().hex}")
    return spark.read.schema(df.schema).parquet(complete_copies(spark, f"{path}/copy=*")[0])


def input_version(spark: SparkSession, *paths: str) -> str:
    """Changes when files under ``paths`` are added, removed or replaced.
    Only file names, sizes and times are read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    row = files.selectExpr("count(*) AS n", "bit_xor(xxhash64(path, length, modificationTime)) AS mark").first()
    return f"{row.n}-{row.mark}"


def stable_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder that is the same for every run of ``job`` over the same inputs.

    Streaming jobs keep their checkpoint and output here, so a rerun resumes
    from the saved stream position instead of starting over.
    """
    digest = hashlib.sha1("\x00".join(inputs).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/repolens/{job}/{digest}"
