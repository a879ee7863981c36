"""Stream incoming files and apply each micro-batch to a store exactly once."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, count, least, lit
from pyspark.sql.streaming import StreamingQuery

from tillsweep.errors import StorageError
from tillsweep.sources.files import FileSystem, escape_glob
from tillsweep.sources.outbox import deliver_documents
from tillsweep.sources.schemas import Schema, to_ddl
from tillsweep.sources.scratch import scratch_scope
from tillsweep.sources.store import Store
from tillsweep.sources.tables import empty_table, read_table

# By default the file source ignores a file that is a week older than the newest it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Pace:
    """Batch size and trigger interval. With no interval, process available files and stop."""

    files_per_batch: int = 1_000
    interval: str | None = None


AVAILABLE_NOW = Pace()


def start_file_stream(
    spark: SparkSession,
    sources: Mapping[str, Schema],
    store_dir: str,
    name: str,
    process_batch: Callable[..., None],
    trigger: Pace,
) -> StreamingQuery:
    """Start a streaming query over the Parquet files arriving at the paths in `sources`.

    `process_batch` receives the store and one DataFrame of new rows per source. Its writes are
    committed atomically with the batch ID, so a batch that Spark replays after a restart is either
    skipped as already committed or reprocessed in full. A file missing a declared column fails the
    query; replace the file under the same name and restart to resume.
    """
    last_batch_key = f"last_batch:{name}"

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        store = Store(spark, store_dir)
        last_batch_id = store.notes.get(last_batch_key, -1)
        if batch_id < last_batch_id:
            raise StorageError(
                f"the checkpoint of stream {name} is older than its store"
            )
        deliver_documents(store)
        if batch_id == last_batch_id:
            return
        files_by_source = dict(
            batch.distinct().groupBy("source").agg(collect_list("file")).collect()
        )
        incoming_dfs = [
            _read_files(spark, files_by_source.get(path, []), schema)
            for path, schema in sources.items()
        ]
        with scratch_scope():
            process_batch(store, *incoming_dfs)
        store.notes[last_batch_key] = batch_id
        store.commit()
        deliver_documents(store)

    source_streams = (
        _stream_new_files(spark, path, schema, trigger)
        for path, schema in sources.items()
    )
    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    return (
        reduce(lambda a, b: a.union(b), source_streams)
        .writeStream.option("checkpointLocation", f"{store_dir}/streams/{name}")
        .foreachBatch(process_batch_once)
        .trigger(**trigger_options)
        .start()
    )


def _stream_new_files(
    spark: SparkSession, path: str, schema: Schema, trigger: Pace
) -> DataFrame:
    """Stream (source, file) for each new row at `path`, a directory or a single-file table."""
    pattern = path
    if FileSystem(spark, path).is_file(path):
        # The file source requires a directory or a glob, so use a glob with a single alternative.
        parent_dir, separator, file_name = path.rpartition("/")
        pattern = f"{parent_dir}{separator}{{{file_name}}}"
    reader = spark.readStream.options(
        maxFilesPerTrigger=trigger.files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    df = reader.schema(to_ddl(schema)).parquet(pattern)
    return df.select(
        lit(path).alias("source"), col("_metadata.file_path").alias("file")
    )


def _read_files(spark: SparkSession, uris: list[str], schema: Schema) -> DataFrame:
    """Read Parquet files, validating the schema of any file with an all-null column.

    Spark reads a missing column as nulls, so only those files need checking.
    """
    if not uris:
        return empty_table(spark, schema)
    df = spark.read.schema(to_ddl(schema)).parquet(*map(_uri_to_escaped_path, uris))
    min_non_null_count = least(count("*"), *map(count, schema)).alias("fewest")
    files_to_validate_df = (
        df.groupBy("_metadata.file_path").agg(min_non_null_count).where("fewest = 0")
    )
    for uri, _ in files_to_validate_df.collect():
        read_table(spark, _uri_to_escaped_path(uri), schema)
    return df


def _uri_to_escaped_path(uri: str) -> str:
    return escape_glob(unquote(uri))
