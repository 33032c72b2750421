"""Reading the project's tables and finding shared scratch space for jobs that write."""

from __future__ import annotations

import re
import tempfile
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession

from quotelake import schemas


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read `<tables_dir>/<name>.parquet` with the table's declared schema.

    The schema is applied explicitly so a file whose physical types differ
    fails loudly instead of silently changing the table's types.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = schemas.TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, as named by `spark.checkpoint.dir`.

    On a cluster this setting must point at storage every executor sees. Only a
    local-mode session without the setting gets a folder made here, since all
    of its tasks share one machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="quotelake-")
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named path under the shared scratch folder (not yet created)."""
    root = shared_dir(spark).rstrip("/")
    return f"{root}/quotelake/{label}-{uuid.uuid4().hex[:12]}"


def job_table(spark: SparkSession, tables_dir: str, job: str) -> tuple[str, str]:
    """(name, root) of the table that a job keeps for a folder of input tables, the same on every run."""
    name = f"quotes_{job}_{zlib.crc32(tables_dir.rstrip('/').encode()):08x}"
    return name, f"{shared_dir(spark).rstrip('/')}/quotelake/tables/{name}"


def local_path(path: str) -> str | None:
    """The local file-system path of a `file:` or scheme-less path; None for remote stores."""
    if path.startswith("file:"):
        return "/" + path[len("file:"):].lstrip("/")
    return None if "://" in path else path


def arrow_filesystem(path: str):
    """(pyarrow file system, path inside it) for a Spark-style path."""
    from pyarrow import fs

    local = local_path(path)
    if local is not None:
        return fs.LocalFileSystem(), local
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
