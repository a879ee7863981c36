"""Export transactions for downstream systems."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from tillsweep.functions.money import format_dollars, to_cents
from tillsweep.functions.times import epoch_seconds
from tillsweep.sources.documents import promote_staged_output
from tillsweep.sources.files import FileSystem

EXPORT_NAME = "transactions.parquet"


def with_dollars(df: DataFrame, *prefixes: str) -> DataFrame:
    """Add `<prefix>_dollars` for each `<prefix>_cents`, formatted as in the reports."""
    return df.withColumns(
        {f"{p}_dollars": format_dollars(col(f"{p}_cents")) for p in prefixes}
    )


def with_cents(df: DataFrame, *prefixes: str) -> DataFrame:
    """Parse each `<prefix>_dollars` into `<prefix>_cents`, failing if it is not whole cents."""
    for prefix in prefixes:
        dollars = col(f"{prefix}_dollars")
        error_message = concat(
            lit(f"{prefix}_dollars is not a whole number of cents: "), dollars
        )
        cents = when(
            dollars.isNotNull(), coalesce(to_cents(dollars), raise_error(error_message))
        )
        df = df.withColumn(f"{prefix}_cents", cents)
    return df


def with_epoch_seconds(df: DataFrame, *prefixes: str) -> DataFrame:
    """Add `<prefix>_epoch_s` for each `<prefix>_ts`, as wall-clock seconds since 1970."""
    return df.withColumns(
        {f"{p}_epoch_s": epoch_seconds(col(f"{p}_ts")) for p in prefixes}
    )


def build_export_rows(transactions: DataFrame) -> DataFrame:
    epoch_df = with_epoch_seconds(transactions, "txn", "download")
    export_df = with_dollars(epoch_df, "old", "amount", "new")
    added_columns = [
        name for name in export_df.columns if name not in transactions.columns
    ]
    return export_df.select("txn_id", "card_id", "terminal_id", *added_columns)


def export_transactions(transactions: DataFrame, folder: str) -> DataFrame:
    """Write the export to a folder, replacing the previous one, and return the data read back."""
    spark = transactions.sparkSession
    export_df = build_export_rows(transactions)
    fs = FileSystem(spark, folder)
    target_path = f"{folder}/{EXPORT_NAME}"
    with ExitStack() as stack:
        staging_dir = fs.temporary_folder(folder, "_staging", stack)
        export_df.write.parquet(f"{staging_dir}/{EXPORT_NAME}")
        promote_staged_output(fs, f"{staging_dir}/{EXPORT_NAME}", target_path)
    return spark.read.schema(export_df.schema).parquet(target_path)
