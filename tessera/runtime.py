"""Where jobs read their tables and keep their output and progress.

Every job that writes tables, saves a model or runs a stream keeps its files
under one shared root: the folder named by ``spark.checkpoint.dir``. On a
cluster that folder must be shared storage (HDFS, S3, ...) so that a lost
executor or a restarted application finds the same files. Only when the
setting is missing and Spark runs in local mode do we fall back to a fresh
temporary folder, which is what tests and single-machine runs need.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCAL_ROOTS: dict[str, str] = {}

# Version of the on-disk layout of job output, checkpoints and state. Bumping it
# gives every job fresh folders instead of resuming from incompatible ones.
LAYOUT_VERSION = "5"


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output, taken from ``spark.checkpoint.dir``.

    The same folder is registered as the SparkContext checkpoint folder, so
    ``DataFrame.checkpoint()`` writes reliable checkpoints there too.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = _LOCAL_ROOTS.get(sc.applicationId)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder on shared storage"
            )
        root = tempfile.mkdtemp(prefix="tessera-work-")
        _LOCAL_ROOTS[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{root.rstrip('/')}/rdd-checkpoints")
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over the given inputs.

    The folder name carries a digest of the input paths, so reruns over the same
    input reuse (and overwrite, or resume) their own output, while runs over
    other inputs never collide.
    """
    digest = hashlib.sha1("\0".join(inputs).encode("utf-8")).hexdigest()[:12]
    return f"{work_root(spark)}/tessera/v{LAYOUT_VERSION}/{job}/{digest}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def source_files(df: DataFrame) -> DataFrame:
    """The files with rows behind a table as read: their path, bytes and time of last change."""
    about = {"path": "file_path", "bytes": "file_size", "changed": "file_modification_time"}
    return df.select(*(F.col(f"_metadata.{field}").alias(name) for name, field in about.items())).distinct()


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Digest of the files of the table at ``path``, which changes with any of them.

    The files are listed, one row each, and not opened, so the cost depends on
    their number and not on the rows in them.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path", "length", "modificationTime")
    digest = files.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("digest"))
    return "-".join(map(str, digest.first()))


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total size in bytes of the files under ``path`` (0 when it does not exist)."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getContentSummary(hpath).getLength() if fs.exists(hpath) else 0


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, as Spark writes tables, and not a single file."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory()
