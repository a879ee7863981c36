"""The bank file register: maps payments to files and reconciles them with the output folder.

A file contains one day's ledger entries over a range of lodgement numbers, so one row describes
it regardless of its payment count. The row is derived from the file's contents and committed with
the payments. A withdrawn file keeps its row, since it may already have been sent to the bank.
"""

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    every,
    explode,
    isnotnull,
    isnull,
    lit,
    sha2,
    split,
    struct,
    substring_index,
    when,
)

from tillsweep.functions.accounts import padded_account
from tillsweep.functions.times import truncate_to_date
from tillsweep.operators.joins import lookup_join
from tillsweep.operators.ordered import OrderedGroups, last_non_null_before
from tillsweep.plans.banking.layout import DETAIL, FILE_PREFIX, FOOTER, RECORD_WIDTH
from tillsweep.plans.banking.records import parse_payment_records, validate_files
from tillsweep.plans.settlement.books import Books
from tillsweep.plans.settlement.ledger import control_totals
from tillsweep.sources.documents import (
    parse_file_date,
    build_day_prefix,
    read_documents,
    read_whole_files,
)
from tillsweep.sources.files import FileSystem, escape_glob
from tillsweep.sources.outbox import get_pending_deliveries
from tillsweep.sources.scratch import materialize

OK, MISSING, ALTERED = "ok", "missing", "altered"
CONTROL_TOTAL_COLUMNS = "record_count", "credit_cents", "debit_cents"
# Upper bound on bank file size: the maximum number of full-width lines at four bytes per character.
_MAX_FILE_BYTES = (FOOTER.largest("record_count") + 2) * (4 * RECORD_WIDTH + 1)


def get_active_files(bank_files: DataFrame) -> DataFrame:
    """Return the registered files that have not been withdrawn."""
    return bank_files.where(~col("withdrawn"))


def list_bank_file_names(
    spark: SparkSession, folder: str, days: Iterable[date] | None = None
) -> list[str]:
    """List the bank file names in a folder across all tags, optionally limited to `days`."""
    prefixes = (
        [f"{FILE_PREFIX}_"]
        if days is None
        else [build_day_prefix(FILE_PREFIX, d) for d in days]
    )
    pattern = f"{folder}/{{{','.join(prefixes)}}}*.dat"
    return FileSystem(spark, folder).matching(pattern) if prefixes else []


def build_register_rows(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Build a register row per valid bank file. Detail records must be in lodgement order."""
    text = col("content").cast("string")

    def get_line(line_no: int) -> Column:
        segment = substring_index(text, "\n", line_no)
        return substring_index(segment, "\n", -1 if line_no > 0 else 1)

    first_detail = get_line(2)
    last_detail = get_line(-3)
    footer = get_line(-2)
    return read_whole_files(spark, paths, _MAX_FILE_BYTES).select(
        "file_name",
        parse_file_date(FILE_PREFIX).alias("business_date"),
        DETAIL.field("lodgement_nr", first_detail).alias("first_lodgement_nr"),
        DETAIL.field("lodgement_nr", last_detail).alias("last_lodgement_nr"),
        *(
            FOOTER.field(name, footer).try_cast("long").alias(name)
            for name in CONTROL_TOTAL_COLUMNS
        ),
        sha2("content", 256).alias("sha256"),
        lit(False).alias("withdrawn"),
    )


def checksum_folder_files(
    spark: SparkSession, folder: str, days: Iterable[date] | None = None
) -> DataFrame:
    """Return (file_name, business_date, found_sha256, is_found) for each bank file in the folder.

    Spark's readers skip empty files, so the rows come from `list_bank_file_names`. An empty file
    has a null checksum.
    """
    names = list_bank_file_names(spark, folder, days)
    exploded_names = explode(array_remove(split(lit("/".join(names)), "/"), ""))
    checksums = build_register_rows(spark, build_file_paths(folder, names)).select(
        "file_name", "sha256"
    )
    listed_files = spark.range(1).select(exploded_names.alias("file_name"))
    return listed_files.join(checksums, "file_name", "left").select(
        "file_name",
        parse_file_date(FILE_PREFIX).alias("business_date"),
        col("sha256").alias("found_sha256"),
        lit(True).alias("is_found"),
    )


def find_duplicate_files(
    spark: SparkSession, staged_paths: list[str], folder: str, names: Collection[str]
) -> dict:
    """Map each staged file's name to a byte-identical file in `names`, where one exists."""
    if not names:
        return {}
    existing_files = build_register_rows(spark, build_file_paths(folder, names))
    unique_files = existing_files.groupBy("sha256").agg(
        F.min("file_name").alias("twin")
    )
    duplicates = build_register_rows(spark, staged_paths).join(unique_files, "sha256")
    return dict(duplicates.select("file_name", "twin").collect())


def filed_entries(books: Books) -> DataFrame:
    """Return the ledger entries of all registered days, each with its `file_name` or null.

    File range starts are unioned with the entries and forward-filled in sort order. This avoids a
    many-to-many join on days with many files and entries.
    """
    ledger = books.ledger()
    bank_files = books.bank_files()
    dated_entries = ledger.withColumn("business_date", truncate_to_date("created_ts"))
    days = bank_files.select("business_date").distinct()
    range_starts = get_active_files(bank_files).select(
        "business_date",
        col("first_lodgement_nr").alias("lodgement_nr"),
        struct("file_name", "last_lodgement_nr").alias("begins"),
    )
    combined = materialize(
        lookup_join(dated_entries, days, "business_date", "left_semi")
        .unionByName(range_starts, allowMissingColumns=True)
        .withColumn("is_entry", isnull("begins"))
    )
    in_file_range = col("lodgement_nr") <= col("file.last_lodgement_nr")
    return (
        OrderedGroups.of(combined, ["business_date"], ["lodgement_nr", "is_entry"])
        .measure(file=last_non_null_before(col("begins")))
        .rows.where("is_entry")
        .select(
            *dated_entries.columns,
            when(in_file_range, col("file.file_name")).alias("file_name"),
        )
    )


def match_files_to_ledger(books: Books, folder: str, names: list[str]) -> DataFrame:
    """Return (file_name, lowest, highest, is_booked) for the named files that contain payments.

    `is_booked` is true if every payment has a ledger entry with the same lodgement number,
    transaction code, account and amount.
    """
    join_keys = "lodgement_nr", "tran_code", "bsb", "account_nr", "amount_cents"
    lines = read_documents(books.store.spark, build_file_paths(folder, names))
    ledger_counts = (
        books.ledger()
        .withColumn("account_nr", padded_account())
        .groupBy(*join_keys)
        .count()
    )
    return (
        lookup_join(
            parse_payment_records(lines.drop("line_no")),
            ledger_counts,
            join_keys,
            "left",
        )
        .groupBy("file_name")
        .agg(
            F.min("lodgement_nr").alias("lowest"),
            F.max("lodgement_nr").alias("highest"),
            every(isnotnull("count")).alias("is_booked"),
        )
    )


def audit_folder(books: Books, folder: str) -> DataFrame:
    """Reconcile the register, ledger and folder without modifying them.

    Each file gets the first `finding` that applies: `unregistered`; `undelivered`, if an
    interrupted job left it in the outbox; `missing`; `altered`, on a checksum mismatch;
    `ledger_differs`, if its entries no longer match its control totals; or `ok`. A day's entries
    that belong to no file are reported as `unfiled`, with a null file name. Ledger days that
    predate the register are not audited.
    """
    found_files = checksum_folder_files(books.store.spark, folder)
    file_name = col("file_name")
    ledger_totals = (
        filed_entries(books)
        .groupBy("file_name", "business_date")
        .agg(*control_totals())
        .select(
            "file_name", "business_date", struct(*CONTROL_TOTAL_COLUMNS).alias("booked")
        )
    )
    pending_names = [
        target.rpartition("/")[2]
        for target in get_pending_deliveries(books.store).values()
    ]
    finding = (
        when(file_name.isNull(), "unfiled")
        .when(isnull("sha256"), "unregistered")
        .when(file_name.isin(pending_names), "undelivered")
        .when(isnull("is_found"), MISSING)
        .when(~col("sha256").eqNullSafe(col("found_sha256")), ALTERED)
        .when(
            ~struct(*CONTROL_TOTAL_COLUMNS).eqNullSafe(col("booked")), "ledger_differs"
        )
        .otherwise(OK)
    )
    return (
        get_active_files(books.bank_files())
        .join(found_files, ["file_name", "business_date"], "full")
        .join(ledger_totals, ["file_name", "business_date"], "full")
        .select(
            *("business_date", "file_name", finding.alias("finding")),
            *(
                "first_lodgement_nr",
                "last_lodgement_nr",
                "record_count",
                "credit_cents",
            ),
            col("booked.record_count").alias("booked_count"),
            col("booked.credit_cents").alias("booked_cents"),
        )
    )


def register_legacy_files(books: Books, folder: str) -> DataFrame:
    """Backfill the register with files that were published before it existed.

    A file is registered only if it is valid, all its payments are in the ledger, and none of them
    appears in another file in the folder. Returns the rows added.
    """
    spark = books.store.spark
    names = list_bank_file_names(books.store.spark, folder)
    paths = build_file_paths(folder, names)
    lines = read_documents(spark, paths)
    payments = (
        parse_payment_records(lines.drop("line_no"))
        .select("file_name", "lodgement_nr")
        .distinct()
    )
    duplicates = payments.groupBy("lodgement_nr").count().where("count > 1")
    new_rows = materialize(
        build_register_rows(spark, paths)
        .where(isnotnull("business_date"))
        .join(get_active_files(books.bank_files()), "file_name", "left_anti")
        .join(validate_files(lines).where("is_valid"), "file_name", "left_semi")
        .join(
            match_files_to_ledger(books, folder, names).where("is_booked"),
            "file_name",
            "left_semi",
        )
        .join(
            lookup_join(payments, duplicates, "lodgement_nr", "left_semi"),
            "file_name",
            "left_anti",
        )
    )
    books.register_files(new_rows)
    books.store.commit()
    return new_rows


def build_file_paths(folder: str, names: Iterable[str]) -> list[str]:
    return [f"{folder}/{escape_glob(name)}" for name in names]
