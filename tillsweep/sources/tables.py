"""Read input tables with schema validation. Each table is one Parquet file or folder."""

import re
from functools import cached_property, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillsweep.errors import InputError
from tillsweep.operators.joins import get_terminal_owners
from tillsweep.sources import schemas
from tillsweep.sources.files import FileSystem
from tillsweep.sources.schemas import Schema

# Compatible source types accepted for each declared type, as they are common in database exports.
# Timezone-aware timestamps are read as wall-clock time in the session time zone.
_INTEGRAL_TYPE_PATTERN = r"tinyint|smallint|int|bigint|decimal\([0-9]+,0\)"
_ACCEPTED_TYPE_PATTERNS = {
    "bigint": _INTEGRAL_TYPE_PATTERN,
    "int": _INTEGRAL_TYPE_PATTERN,
    "timestamp_ntz": "timestamp(_ntz)?",
    "array<double>": "array<(float|double)>",
}


def read_table(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the declared columns, failing if any is missing or has an incompatible type.

    Passing the schema to the reader would silently fill missing columns with nulls.
    """
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        raise InputError(f"cannot read {path}: {error.getMessage()}") from error
    actual_types = dict(df.dtypes)
    for name, dtype in schema.items():
        if name not in actual_types:
            raise InputError(f"{path} lacks column {name}")
        if not re.fullmatch(
            _ACCEPTED_TYPE_PATTERNS.get(dtype, dtype), actual_types[name]
        ):
            raise InputError(
                f"column {name} of {path} is {actual_types[name]}, not {dtype}"
            )
    return schemas.conform_to_schema(df, schema)


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from joins and unions."""
    null_exprs = (f"CAST(NULL AS {dtype}) `{name}`" for name, dtype in schema.items())
    return spark.range(0).selectExpr(*null_exprs).where(lit(False))


def union_with_archives(live_df: DataFrame, archive_dfs: list[DataFrame]) -> DataFrame:
    """Union live transactions with the archived transactions of closed months."""
    return reduce(
        lambda acc, df: acc.unionByName(df.drop("archive_month")), archive_dfs, live_df
    )


def _lazy_input_table(name: str) -> cached_property:
    schema = schemas.INPUT_TABLES[name]
    return cached_property(lambda self: read_table(self.spark, self.path(name), schema))


class Tables:
    """Lazily loaded tables from one input folder.

    Each table's file listing is cached on first access, so all steps of a job see the same files.
    """

    feed = _lazy_input_table("txn_feed")
    bulk_feed = _lazy_input_table("bulk_feed")
    live_transactions = _lazy_input_table("card_txns")
    ledger = _lazy_input_table("ledger_entries")
    merchants = _lazy_input_table("merchants")
    terminals = _lazy_input_table("terminals")
    bank_archive = _lazy_input_table("bank_archive")
    card_reviews = _lazy_input_table("card_reviews")
    partner_transactions = _lazy_input_table("partner_txns")
    transaction_reviews = _lazy_input_table("txn_reviews")
    run_log = _lazy_input_table("run_log")
    parameters = _lazy_input_table("app_parameters")
    organisations = _lazy_input_table("organisations")
    reference_values = _lazy_input_table("reference_values")

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @cached_property
    def transactions(self) -> DataFrame:
        """All loaded transactions, both live and archived."""
        return union_with_archives(self.live_transactions, self.archives)

    @cached_property
    def archives(self) -> list[DataFrame]:
        """Archived transaction tables for closed months, if any."""
        return self._carried("archived_txns")

    @cached_property
    def bank_files(self) -> DataFrame:
        """The register of bank files published by previous stores."""
        carried_dfs = self._carried("bank_files")
        return (
            carried_dfs[0]
            if carried_dfs
            else empty_table(self.spark, schemas.BANK_FILES)
        )

    @cached_property
    def owners(self) -> DataFrame:
        return get_terminal_owners(self.terminals, self.merchants)

    def _carried(self, name: str) -> list[DataFrame]:
        path = self.path(name)
        if not FileSystem(self.spark, path).exists(path):
            return []
        return [read_table(self.spark, path, schemas.CARRIED_FORWARD_TABLES[name])]


# A query's input: a folder path or already opened tables, such as those of the live books.
Source = str | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    return source if isinstance(source, Tables) else Tables(spark, source)
