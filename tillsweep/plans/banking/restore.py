"""Restore missing and corrupted bank files exactly as they were published.

A reissue redistributes a day's payments into new files. A restore preserves file names, so the
register, the published summaries and the bank's records stay consistent. Each file is rebuilt from
the ledger entries the register assigns to it, and is published only if its SHA-256 matches the
register.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, every, isnull, lit, when

from tillsweep.operators.calendar import Period
from tillsweep.operators.joins import lookup_join
from tillsweep.plans.banking import register
from tillsweep.plans.banking.bank_file import SenderInfo, render_assigned_entries
from tillsweep.plans.banking.publishing import deliver
from tillsweep.plans.banking.records import validate_files
from tillsweep.plans.banking.reissue import fits_detail_record
from tillsweep.plans.settlement.books import Books
from tillsweep.plans.settlement.ledger import control_totals
from tillsweep.sources.documents import (
    SINGLE_FILE,
    promote_staged_output,
    read_documents,
    stage_documents,
)
from tillsweep.sources.files import FileSystem
from tillsweep.sources.scratch import materialize, materialize_with_metrics
from tillsweep.sources.settings import Settings, read_payer

RESTORED = "restored"


def restore_files(
    books: Books, folder: str, period: Period, force: bool = False
) -> DataFrame:
    """Restore a period's files, and return (business_date, file_name, finding, outcome) for each
    that was `missing` or `altered`. The outcome is the first that applies:

    - `other_payments`: a valid file with the same name contains payments that are not in the
      ledger. It could be forged or belong to another store, so it is replaced only with `force`.
    - `ledger_differs`: its entries no longer match its control totals or fit the record layout.
    - `text_differs`: the totals match, but a payee or the sender's settings have since changed.
    - `restored`: any existing file with the same name is moved to `_superseded/`.

    The books are not modified, so an interrupted restore is safe to rerun. A file moved out of the
    folder for sending counts as missing; restore into an empty folder to get copies instead.
    """
    deliver(books)
    spark = books.store.spark
    fs = FileSystem(books.store.spark, folder)
    damaged_files, metrics = materialize_with_metrics(
        _find_damaged_files(books, folder, period),
        count=count("*"),
        altered=collect_list(
            when(col("finding") == register.ALTERED, col("file_name"))
        ),
    )
    report_columns = "business_date", "file_name", "finding"
    if not metrics["count"]:
        return damaged_files.select(*report_columns, lit(RESTORED).alias("outcome"))

    settings = Settings(books.tables.parameters)
    sender = SenderInfo.of(read_payer(books.tables.organisations, settings), settings)
    lines = render_assigned_entries(
        _get_reconciled_entries(books, damaged_files), sender
    )
    protected_files = _find_unbooked_files(
        books, folder, [] if force else metrics["altered"]
    )
    outcome = (
        when(col("is_spared"), "other_payments")
        .when(isnull("rebuilt"), "ledger_differs")
        .when(col("rebuilt") == col("sha256"), RESTORED)
        .otherwise("text_differs")
    )
    with ExitStack() as stack:
        staging_dir = fs.temporary_folder(folder, "_staging", stack)
        staged_paths = stage_documents(lines, f"{staging_dir}/text", SINGLE_FILE)
        rebuilt_files = register.build_register_rows(spark, list(staged_paths.values()))
        report = materialize(
            damaged_files.join(
                rebuilt_files.selectExpr("file_name", "sha256 AS rebuilt"),
                "file_name",
                "left",
            )
            .join(protected_files, "file_name", "left")
            .select(*report_columns, outcome.alias("outcome"))
        )
        for (name,) in (
            report.where(col("outcome") == RESTORED).select("file_name").collect()
        ):
            promote_staged_output(fs, staged_paths[name], f"{folder}/{name}")
            books.store.on_write(f"{folder}/{name}")
    return report


def _find_damaged_files(books: Books, folder: str, period: Period) -> DataFrame:
    """Return the register rows for the period's files that are missing or fail their checksum."""
    in_period = col("business_date").between(period.first, period.last)
    expected_files = register.get_active_files(books.bank_files()).where(in_period)
    days = [
        day for (day,) in expected_files.select("business_date").distinct().collect()
    ]
    found_files = register.checksum_folder_files(books.store.spark, folder, days).drop(
        "business_date"
    )
    finding = when(col("is_found"), register.ALTERED).otherwise(register.MISSING)
    compared = expected_files.join(found_files, "file_name", "left").withColumn(
        "finding", finding
    )
    return compared.where(~col("sha256").eqNullSafe(col("found_sha256")))


def _get_reconciled_entries(books: Books, damaged_files: DataFrame) -> DataFrame:
    """Return the entries of files that still reconcile with the ledger, and so fit file limits."""
    entries = materialize(
        lookup_join(
            register.filed_entries(books), damaged_files, "file_name", "left_semi"
        )
    )
    totals = entries.groupBy("file_name").agg(
        *control_totals(), every(fits_detail_record()).alias("all_fit")
    )
    reconciled = totals.where("all_fit").join(
        damaged_files, ["file_name", *register.CONTROL_TOTAL_COLUMNS], "left_semi"
    )
    return lookup_join(entries, reconciled, "file_name", "left_semi")


def _find_unbooked_files(books: Books, folder: str, names: list[str]) -> DataFrame:
    """Return (file_name, is_spared) for valid files in `names` with payments not in the ledger."""
    lines = read_documents(books.store.spark, register.build_file_paths(folder, names))
    unbooked_files = register.match_files_to_ledger(books, folder, names).where(
        ~col("is_booked")
    )
    valid_files = (
        validate_files(lines)
        .where("is_valid")
        .selectExpr("file_name", "true AS is_spared")
    )
    return valid_files.join(unbooked_files, "file_name", "left_semi")
