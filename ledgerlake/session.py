"""Session helpers: the shared work folder and file-system checks.

Intermediate tables (the curated fact, the metric store, stream checkpoints)
live under the folder the cluster names in ``spark.checkpoint.dir``, which
every executor can reach. Only a local-mode session without that setting gets
a fresh private folder, created here and set as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for this application's intermediate tables."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlake-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder below the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


#: The newest marker file that this process wrote, by marker.
_newest_marker: dict[str, str] = {}


def _marker_files(fs, jpath) -> list[str]:
    """The numbered files of a marker, oldest first."""
    if not fs.exists(jpath):
        return []
    return sorted(p for p in (st.getPath().toString() for st in fs.listStatus(jpath)) if p.rsplit("/", 1)[-1].isdigit())


def _put_file(spark: SparkSession, path: str, number: int, text: str) -> str:
    """Write file ``number`` of a folder: complete, or not at all. Fails if it is there."""
    new, fs = _hadoop_fs(spark, f"{path}/{number:012d}")
    unfinished, _ = _hadoop_fs(spark, f"{path}/_unfinished-{uuid.uuid4().hex[:8]}")
    out = fs.create(unfinished, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(new) or not fs.rename(unfinished, new):
        raise OSError(f"{path}: could not put file {number} in place")
    return new.toString()


def append_record(spark: SparkSession, path: str, number: int, text: str) -> None:
    """Add record ``number`` to a log kept as one small file per record; earlier ones stay."""
    _put_file(spark, path, number, text)


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Record a small progress text under ``path``.

    Each text is a new file with the next number, written under another name
    and then renamed, so a stop at any point leaves the last complete one. The
    file before it is removed afterwards if this process wrote it.
    """
    jpath, fs = _hadoop_fs(spark, path)
    files = _marker_files(fs, jpath)
    number = int(files[-1].rsplit("/", 1)[-1]) + 1 if files else 0
    new = _put_file(spark, path, number, text)
    old = _newest_marker.get(path)
    if old:
        fs.delete(_hadoop_fs(spark, old)[0], False)
    _newest_marker[path] = new


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The text recorded last under ``path``, a marker or a log, or None."""
    jpath, fs = _hadoop_fs(spark, path)
    files = _marker_files(fs, jpath)
    if not files:
        return None
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(_hadoop_fs(spark, files[-1])[0]), "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def source_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short hash of the given files' names, sizes and modification times."""
    import hashlib

    digest = hashlib.sha1()
    for p in sorted(paths):
        jpath, fs = _hadoop_fs(spark, p)
        if not fs.exists(jpath):
            digest.update(f"{p}:missing".encode())
            continue
        summary = fs.getContentSummary(jpath)
        status = fs.getFileStatus(jpath)
        digest.update(
            f"{p}:{summary.getLength()}:{summary.getFileCount()}:{status.getModificationTime()}".encode()
        )
    return digest.hexdigest()[:16]


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this process created earlier in the same run."""
    jpath, fs = _hadoop_fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def list_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the folders matching a glob pattern (metadata only, no data read)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(jpath)
    if statuses is None:
        return []
    return [st.getPath().toString() for st in statuses if st.isDirectory()]


def total_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Bytes stored under the given paths (metadata only)."""
    size = 0
    for p in paths:
        jpath, fs = _hadoop_fs(spark, p)
        if fs.exists(jpath):
            size += int(fs.getContentSummary(jpath).getLength())
    return size


def total_files(spark: SparkSession, paths: list[str]) -> int:
    """Number of files under the given paths (metadata only)."""
    found = (_hadoop_fs(spark, p) for p in paths)
    return sum(int(fs.getContentSummary(jpath).getFileCount()) for jpath, fs in found if fs.exists(jpath))


def buckets_for(spark: SparkSession, paths: list[str], bytes_per_bucket: int = 1 << 30) -> int:
    """A hash-bucket count that keeps about ``bytes_per_bucket`` of state per bucket, at least 8."""
    want = -(-total_bytes(spark, paths) // bytes_per_bucket)
    return int(max(8, want))
