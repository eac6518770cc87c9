"""Small named records kept beside the lake's tables: what was begun, what was done, which columns exist.

A record is one JSON file, written under a hidden name and then renamed, so a reader sees all of it or
nothing.  Reading and writing them takes no Spark job.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


def _folder(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_record(spark: SparkSession, path: str, name: str, fields: dict) -> None:
    """Keep ``fields`` as ``name`` in the folder ``path``; a record that is there already stays as it is."""
    jvm, folder, fs = _folder(spark, path)
    target = jvm.org.apache.hadoop.fs.Path(folder, f"{name}.json")
    if fs.exists(target):
        return
    hidden = jvm.org.apache.hadoop.fs.Path(folder, f"_{name}.json")
    out = fs.create(hidden, True)
    try:
        out.write(json.dumps(fields).encode())
    finally:
        out.close()
    fs.rename(hidden, target)


def record_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the records in the folder ``path``, in order."""
    _, folder, fs = _folder(spark, path)
    found = [st.getPath().getName() for st in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(n.removesuffix(".json") for n in found if n.endswith(".json") and not n.startswith(("_", ".")))


def read_record(spark: SparkSession, path: str, name: str) -> dict:
    jvm, folder, fs = _folder(spark, path)
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(folder, f"{name}.json"))
    try:
        return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
