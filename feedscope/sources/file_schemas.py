"""Per-file schema checks of raw Parquet files, run on the executors.

Spark's reader reconciles files to one schema, which hides a file that lacks a
column. Here each task reads the footers of its share of the files with
pyarrow and reports files whose columns or types differ from the declared
schema; only the problems come back to the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The footer reader runs in Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Arrow types a Parquet column may carry for each declared Spark type.
ARROW_TYPES = {
    "bigint": ("int64",),
    "int": ("int32",),
    "string": ("string", "large_string"),
    "timestamp_ntz": ("timestamp[us]", "timestamp[ms]", "timestamp[ns]"),
    "timestamp": ("timestamp[us, tz=UTC]", "timestamp[ms, tz=UTC]", "timestamp[ns, tz=UTC]"),
    "date": ("date32[day]",),
    "double": ("double",),
}

# How many problems are reported in the error message.
REPORTED_PROBLEMS = 20


def _open(path: str):
    from pyarrow import fs

    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def _problems(expected: dict[str, tuple[str, ...]]):
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow as pa
        import pyarrow.parquet as pq

        def plain(t):
            # Dictionary-encoded columns hold values of their value type.
            return t.value_type if pa.types.is_dictionary(t) else t

        for batch in batches:
            paths, found = [], []
            for path in batch["path"]:
                filesystem, local = _open(path)
                have = {f.name: str(plain(f.type)) for f in pq.read_schema(local, filesystem=filesystem)}
                for name, allowed in expected.items():
                    if name not in have:
                        paths.append(path)
                        found.append(f"missing column {name}")
                    elif have[name] not in allowed:
                        paths.append(path)
                        found.append(f"column {name} is {have[name]}")
            if paths:
                yield pd.DataFrame({"path": pd.Series(paths, dtype=object), "problem": pd.Series(found, dtype=object)})

    return check


def file_schema_problems(spark: SparkSession, files: list[str], schema: T.StructType) -> list[tuple[str, str]]:
    """The first problems found across ``files`` against ``schema`` (an empty list when all match)."""
    expected = {f.name: ARROW_TYPES[f.dataType.simpleString()] for f in schema.fields}
    if not files:
        return []
    paths = spark.createDataFrame([(p,) for p in files], "path string")
    parts = max(1, min(len(files), spark.sparkContext.defaultParallelism * 4))
    found = paths.repartition(parts).mapInPandas(_problems(expected), "path string, problem string")
    return [(r.path, r.problem) for r in found.orderBy(F.col("path"), F.col("problem")).limit(REPORTED_PROBLEMS).collect()]
