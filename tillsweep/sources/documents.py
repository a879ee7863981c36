"""Read and write ordered text documents as DataFrames of (file_name, line_no, line).

The output layout depends on the document type, not its size. A bank file is bounded by its format,
so it is a single plain UTF-8 file. A report is unbounded, so it is a folder of numbered parts and
no single task has to write all of it; `cat NAME/*/*.txt` prints it in order.
"""

import re
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_format,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    substring_index,
    url_decode,
)

from tillsweep.errors import SettingError
from tillsweep.functions.money import integer_divide
from tillsweep.functions.text import replace_line_breaks
from tillsweep.sources.files import FileSystem, unique_name
from tillsweep.sources.schemas import LINES
from tillsweep.sources.tables import empty_table

SUPERSEDED_FOLDER = "_superseded"
_TAG = re.compile(r"[A-Za-z0-9_-]+")
_FILE_NUMBER = re.compile(r"-[0-9]+$")
# Bypass Hadoop's local checksum files, which would make reads of an edited file fail.
_RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@dataclass(frozen=True)
class OutputLayout:
    """A folder with `part_lines` lines per part, or a single file if `part_lines` is None."""

    part_lines: int | None


SINGLE_FILE = OutputLayout(None)
MULTIPART = OutputLayout(1 << 20)


def is_valid_tag(tag: str) -> bool:
    return bool(_TAG.fullmatch(tag)) and not _FILE_NUMBER.search(tag)


def validate_tag(tag: str) -> str:
    if not _TAG.fullmatch(tag):
        raise SettingError(
            f"file tag {tag!r} may hold only letters, digits, '_' and '-'"
        )
    if _FILE_NUMBER.search(tag):
        raise SettingError(
            f"file tag {tag!r} would pass for a further file of another tag"
        )
    return tag


def build_file_name(
    prefix: str, day: Column, tag: str, file_no: Column | None = None
) -> Column:
    """Build the name `<prefix>_<ddMMyyyy>_<tag>.dat`, with optional `-<file_no>` after the tag."""
    suffix = concat_ws("-", lit(f"_{validate_tag(tag)}"), lit(file_no).cast("string"))
    return concat(lit(f"{prefix}_"), date_format(day, "ddMMyyyy"), suffix, lit(".dat"))


def build_day_prefix(prefix: str, day: date) -> str:
    """Return the file name prefix for a document type and date."""
    return f"{prefix}_{day:%d%m}{day.year:04d}_"


def parse_file_date(prefix: str) -> Column:
    """Parse the date from `file_name`, returning null if it has no valid date."""
    digits = regexp_extract("file_name", f"^{prefix}_([0-9]{{8}})_", 1)
    return regexp_replace(digits, "(..)(..)(....)", "$3-$2-$1").try_cast("date")


def stage_documents(
    lines_df: DataFrame, staging_dir: str, layout: OutputLayout
) -> dict[str, str]:
    """Write documents to a new staging folder and return their staged paths by file name."""
    partition_cols = ["file_name"]
    if layout.part_lines:
        part = integer_divide(col("line_no") - 1, layout.part_lines).cast("string")
        lines_df = lines_df.withColumn("part", lpad(part, 10, "0"))
        partition_cols = [*partition_cols, "part"]
    (
        lines_df.select(*partition_cols, "line_no", "line")
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, replace_line_breaks(col("line")).alias("line"))
        .write.partitionBy(*partition_cols)
        .options(maxRecordsPerFile=0, compression="none")
        .text(staging_dir)
    )
    fs = FileSystem(lines_df.sparkSession, staging_dir)
    staged_paths = {}
    for entry in fs.names(staging_dir):
        path = f"{staging_dir}/{entry}"
        if layout == SINGLE_FILE:
            (part_file,) = fs.names(path)
            path = f"{path}/{part_file}"
        staged_paths[entry.removeprefix("file_name=")] = path
    return staged_paths


def promote_staged_output(fs: FileSystem, staged_path: str, target: str) -> None:
    """Rename staged output to its final path, so readers never see a partial write.

    The previous version may already have been sent downstream, so it is kept under `_superseded/`.
    A file is copied there and then replaced, so the target always exists. Folders cannot be swapped
    atomically, so the previous report is restored if the new one cannot be moved into place. A
    report only needs regenerating if the process crashes between the two renames.
    """
    if not fs.exists(target):
        fs.move(staged_path, target)
        return
    superseded_path = _build_superseded_path(fs, target)
    if fs.is_file(target) and fs.is_file(staged_path):
        fs.copy(target, superseded_path)
        fs.replace(staged_path, target)
        return
    fs.move(target, superseded_path)
    try:
        fs.move(staged_path, target)
    finally:
        if not fs.exists(target):
            fs.move(superseded_path, target)


def publish_documents(
    lines_df: DataFrame, output_dir: str, layout: OutputLayout
) -> list[str]:
    """Write documents to a folder, replacing any with the same name, and return their paths."""
    fs = FileSystem(lines_df.sparkSession, output_dir)
    with ExitStack() as scope:
        staging_dir = fs.temporary_folder(output_dir, "_staging", scope)
        staged_paths = stage_documents(lines_df, f"{staging_dir}/text", layout)
        for name, path in staged_paths.items():
            promote_staged_output(fs, path, f"{output_dir}/{name}")
    return [f"{output_dir}/{name}" for name in staged_paths]


def read_documents(
    spark: SparkSession, paths: str | list[str], pattern: str = "*"
) -> DataFrame:
    """Read text files, or the files matching `pattern` in folders, with their line numbers.

    Lines are numbered within each input split and offset by the line counts of the preceding
    splits, so a file of any size is read in parallel.
    """
    if not paths:
        return empty_table(spark, LINES)
    reader = spark.read.options(**_RAW_LOCAL_FS_OPTIONS)
    text_df = reader.text(
        paths, recursiveFileLookup=True, pathGlobFilter=pattern
    ).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("line"),
    )
    document_path = regexp_replace("path", r"/part=[0-9]+/[^/]+\z", "")
    encoded_name = replace(
        substring_index(document_path, "/", -1), lit("+"), lit("%2B")
    )
    running_count = F.sum("count").over(
        Window.partitionBy(document_path).orderBy("path", "split")
    )
    split_offsets_df = (
        text_df.groupBy("path", "split")
        .count()
        .select(
            "path",
            "split",
            url_decode(encoded_name).alias("file_name"),
            (running_count - col("count")).alias("lines_before"),
        )
    )
    split_window = Window.partitionBy("path", "split").orderBy("read_order")
    return (
        text_df.withColumn("read_order", monotonically_increasing_id())
        .withColumn("position", row_number().over(split_window))
        .join(split_offsets_df, ["path", "split"])
        .select(
            "file_name",
            (col("lines_before") + col("position")).alias("line_no"),
            "line",
        )
    )


def read_whole_files(
    spark: SparkSession, paths: list[str], most_bytes: int
) -> DataFrame:
    """Read staged or published files as (file_name, content), with null content if oversized."""
    if not paths:
        return empty_table(spark, {"file_name": "string", "content": "binary"})
    files_df = spark.read.options(**_RAW_LOCAL_FS_OPTIONS).load(paths, "binaryFile")
    name = regexp_extract(
        "path", r"(?:/file_name=(?=[^/]+/[^/]+$)|/(?=[^/]+$))([^/]+)", 1
    )
    within_limit = col("length") <= most_bytes
    oversized_df = files_df.where(~within_limit).withColumn("content", lit(None))
    return (
        files_df.where(within_limit)
        .union(oversized_df)
        .select(name.alias("file_name"), "content")
    )


def _build_superseded_path(fs: FileSystem, path: str) -> str:
    return (
        f"{fs.parent(path)}/{SUPERSEDED_FOLDER}/{unique_name(PurePosixPath(path).name)}"
    )
