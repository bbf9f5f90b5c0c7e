"""Batch ingest of CSV extract folders into Parquet datasets.

Every file directly inside a source folder whose name ends with ``.csv``
(case-sensitive; subfolders are not entered) becomes its own Parquet dataset.
Datasets keep the folder layout of the sources relative to the first source:
``<target>/<source relative to the first>/<name with the final .csv replaced by
.parquet>``.  A source outside the first one goes under the target by its own
folder name.  Column types are inferred from the text, as the extract files
carry no schema.  The run fails before writing anything when any target dataset
already exists.

Run as a batch job (with the package on the Python path)::

    python -m aerolap.sources.ingest --target T SOURCE [SOURCE ...]
    spark-submit aerolap/sources/ingest.py --target T SOURCE [SOURCE ...]
"""

from __future__ import annotations

import argparse
import hashlib
import posixpath
import re
import sys
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolap.session import build_session, full_path, path_exists
from aerolap.sources.tables import read_csv, write_parquet

CSV_SUFFIX = ".csv"
PARQUET_SUFFIX = ".parquet"


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the plain files directly inside ``folder`` (any Hadoop file system).

    Names that start with an underscore or a dot are hidden files to Spark and left out.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(st.getPath().getName() for st in fs.listStatus(path)
                  if st.isFile() and st.getPath().getName()[0] not in "._")


def dataset_name(file_name: str) -> str | None:
    """``a.csv`` -> ``a.parquet``, ``b.csv.csv`` -> ``b.csv.parquet``; None if not CSV."""
    if not file_name.endswith(CSV_SUFFIX):
        return None
    return file_name[: -len(CSV_SUFFIX)] + PARQUET_SUFFIX


def relative_folder(source: str, first: str) -> str:
    """Where a source's datasets go under the target, relative to the first source."""
    src, base = source.rstrip("/"), first.rstrip("/")
    if src == base:
        return ""
    if src.startswith(base + "/"):
        return src[len(base) + 1:]
    return posixpath.basename(src)


def plan_ingest(spark: SparkSession, sources: Sequence[str], target: str) -> list[tuple[str, str]]:
    """(source file, dataset path relative to the target) for every CSV file to ingest."""
    if not sources:
        raise ValueError("at least one source folder is needed")
    plan = []
    for source in sources:
        rel = relative_folder(source, sources[0])
        for name in list_files(spark, source):
            ds = dataset_name(name)
            if ds is not None:
                plan.append((f"{source.rstrip('/')}/{name}", posixpath.join(rel, ds)))
    by_target: dict[str, str] = {}
    for file, dataset in plan:
        if by_target.setdefault(dataset, file) != file:
            raise ValueError(f"{by_target[dataset]} and {file} would both become {dataset}")
    return plan


def convert_files(spark: SparkSession, plan: Sequence[tuple[str, str]], target: str,
                  parallel_files: int, schema: T.StructType | str | None) -> list[int]:
    """Write each (source file, dataset path) of ``plan`` under ``target``; rows per dataset.

    Fails before writing anything when a dataset exists.  Rows are counted as they are
    written.
    """
    taken = [ds for _, ds in plan if path_exists(spark, f"{target}/{ds}")]
    if taken:
        raise FileExistsError(f"target datasets already exist: {', '.join(taken)}")

    def convert(item: tuple[str, str]) -> int:
        source, dataset = item
        written = Observation()
        write_parquet(read_csv(spark, literal_path(source), schema).observe(
            written, F.count(F.lit(1)).alias("rows")), f"{target}/{dataset}")
        return written.get["rows"]

    with ThreadPoolExecutor(max_workers=max(1, int(parallel_files))) as pool:
        return list(pool.map(convert, plan))


def literal_path(path: str) -> str:
    """``path`` for readers that would take some of its characters as wildcards."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def ingest_csv_dirs(spark: SparkSession, sources: Sequence[str], target: str,
                    parallel_files: int = 4, schema: T.StructType | str | None = None) -> DataFrame:
    """Convert each CSV file of the sources to its own Parquet dataset under ``target``.

    Files are independent, so up to ``parallel_files`` conversions run as
    concurrent Spark jobs.  Column types are inferred from each file's text,
    which costs a full extra pass over it; pass ``schema`` when every file has
    the same known layout to read each file once.  Returns one row per dataset:
    ``dataset`` (path relative to the target) and ``row_count`` (records written).
    """
    target = target.rstrip("/")
    plan = plan_ingest(spark, sources, target)
    counts = convert_files(spark, plan, target, parallel_files, schema)
    return spark.createDataFrame([(ds, n) for (_, ds), n in zip(plan, counts)],
                                 "dataset string, row_count bigint")


def separate_dataset(folder: str, file_name: str) -> str:
    """A dataset path of its own for a file of ``folder``, given as a full path.

    The folder's name is followed by a digest of its whole path, so folders that share a
    name never share a dataset.  Characters with a meaning in paths are escaped, and no
    name starts as hidden ones do.
    """
    def plain(name: str) -> str:
        return re.sub("^[._]", lambda m: f"%{ord(m[0]):02X}", quote(name, safe=" "))

    digest = hashlib.sha256(folder.encode()).hexdigest()[:16]
    return f"{plain(posixpath.basename(folder))}-{digest}/{plain(dataset_name(file_name))}"


def ingest_scattered_sources(spark: SparkSession, sources: Sequence[str], target: str,
                             parallel_files: int = 4,
                             schema: T.StructType | str | None = None) -> DataFrame:
    """Convert the CSV files of unrelated delivery folders, same-named ones included.

    Works like ``ingest_csv_dirs``, but every folder has its own place under ``target``
    wherever it lies (see ``separate_dataset``).  A folder named twice is read once.  A
    second run into the same target fails and changes nothing.  Returns one row per
    dataset: ``source`` (the full path of the file), ``dataset`` and ``row_count``.
    """
    target = target.rstrip("/")
    folders = dict.fromkeys(full_path(spark, source) for source in sources)
    plan = [(f"{folder}/{name}", separate_dataset(folder, name)) for folder in folders
            for name in list_files(spark, folder) if dataset_name(name)]
    counts = convert_files(spark, plan, target, parallel_files, schema)
    return spark.createDataFrame([(*item, n) for item, n in zip(plan, counts)],
                                 "source string, dataset string, row_count bigint")


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.split("\n\n")[0])
    parser.add_argument("--target", required=True, help="folder that receives the datasets")
    parser.add_argument("sources", nargs="+", help="source folders; the first sets the layout")
    args = parser.parse_args(argv)
    spark = build_session(app_name="aerolap-ingest")
    for row in ingest_csv_dirs(spark, args.sources, args.target).collect():
        print(f"{row['dataset']}\t{row['row_count']}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
