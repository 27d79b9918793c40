"""Where jobs keep their tables, and small file-system helpers.

Jobs write to folders under a warehouse root that the caller passes in. Staging folders and run
markers live under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), so every
executor and a restarted driver see them.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    On a cluster the setting is required. Only a local-mode session, whose executors all run on
    this machine, gets a fresh scratch folder of its own when the setting is missing.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripintent-"))
    return sc.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Makes sure ``DataFrame.checkpoint()`` has a folder to write to."""
    shared_dir(spark)


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return os.path.join(shared_dir(spark), "tripintent", purpose, uuid.uuid4().hex)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in a folder; empty if it does not exist."""
    fs, hpath = _fs_path(spark, folder)
    return [f.getPath().getName() for f in fs.listStatus(hpath)] if fs.exists(hpath) else []


def parents(spark: SparkSession, folder: str, depth: int, name: str) -> list[str]:
    """Folders ``depth`` levels below ``folder``, relative to it, that hold something called ``name``."""
    fs, hpath = _fs_path(spark, "/".join([folder, *["*=*"] * depth, name]))
    paths = [f.getPath().getParent().toString().split("/") for f in fs.globStatus(hpath) or []]
    return ["/".join(p[-depth:]) for p in paths]


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file."""
    fs, hpath = _fs_path(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> bool:
    """Writes a small text file so that others see it whole or not at all; false if there is one already."""
    jvm = spark.sparkContext._jvm
    fs, hpath = _fs_path(spark, path)
    _, draft = _fs_path(spark, f"{os.path.dirname(path)}/.{uuid.uuid4().hex}")
    stream = fs.create(draft)
    stream.write(bytearray(text.encode()))
    stream.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.toUri() if draft.toUri().getScheme() else fs.getUri(),
                                                                  spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        context.rename(draft, hpath, options)
    except Py4JJavaError as error:
        fs.delete(draft, False)
        if error.java_exception.getClass().getSimpleName() == "FileAlreadyExistsException":
            return False
        raise
    return True


def version(spark: SparkSession, path: str) -> tuple[int, int]:
    """Length and latest change of the files at ``path``: differs once its data is replaced."""
    fs, hpath = _fs_path(spark, path)
    files = list(fs.listStatus(hpath))
    return sum(f.getLen() for f in files), max((f.getModificationTime() for f in files), default=0)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder this run created itself (staging output); never called on caller paths."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def release_memory(spark: SparkSession) -> None:
    """Lets go of what a finished step leaves behind: its plans in the driver's heap and its shuffle files.

    Planning wide rows leaves hundreds of megabytes of garbage. Until it is collected the heap grows towards its limit
    and Spark keeps the step's shuffle files on the executors' disks.
    """
    spark.sparkContext._jvm.System.gc()


def materialize(df):
    """Checkpoints a DataFrame that several branches of a plan read, so its inputs run once.

    The rows go to the shared checkpoint folder, which also cuts the lineage: a lost executor
    re-reads them instead of recomputing everything upstream.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = df.checkpoint(eager=True)
    release_memory(df.sparkSession)
    return rows


def stored(df):
    """Writes a DataFrame once as Parquet under the shared folder and returns the rows read back.

    Like ``materialize`` it cuts the plan, so that each part is planned on its own. Wide rows of flags and
    repeated ids take a small part of a checkpoint's space, and readers load only the columns they use.
    """
    spark = df.sparkSession
    path = new_folder(spark, "stored")
    df.write.parquet(path)
    release_memory(spark)
    return spark.read.schema(df.schema).parquet(path)
