"""File-system operations through Hadoop's FileSystem API.

Used for the metadata steps Spark's writers do not cover: publishing a staged
folder by one rename and listing table versions.  Works on any Hadoop file
system (local, HDFS, object stores through their connectors).
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Rename one file or folder; raises if the file system refuses."""
    fs, s = _fs(spark, src)
    d = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"rename failed: {src} -> {dst}")


def delete(spark: SparkSession, path: str) -> None:
    """Delete a file or a whole folder; nothing happens if it does not exist."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder ([] if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths that match a pattern ([] if there is none)."""
    fs, p = _fs(spark, pattern)
    return [st.getPath().toString() for st in fs.globStatus(p) or []]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the files directly under a folder."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().toString() for st in fs.listStatus(p) if st.isFile()]


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of a path (e.g. 'file:/data/x' for a local path)."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def replace(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst`` in one step, replacing an existing ``dst``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    d = jvm.org.apache.hadoop.fs.Path(dst)
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(d.toUri(), conf)
    parent = d.getParent()
    fs, _ = _fs(spark, dst)
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    renames = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    renames[0] = overwrite
    fc.rename(jvm.org.apache.hadoop.fs.Path(src), d, renames)
