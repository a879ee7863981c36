"""Parse and validate bank files, and aggregate their payouts by account.

The transformations take a DataFrame of (file_name, line_no, line), either from the stored archive
or from a folder of text files read by `read_bank_files`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    nullif,
    replace,
    rtrim,
    when,
)

from tillsweep.functions.accounts import normalized_account
from tillsweep.functions.nulls import total
from tillsweep.functions.rules import CREDIT_CODE, is_credit
from tillsweep.plans.accounting.payees import get_known_accounts
from tillsweep.plans.banking.layout import DETAIL, FILE_PREFIX, FOOTER, HEADER
from tillsweep.sources import schemas
from tillsweep.sources.documents import read_documents
from tillsweep.sources.store import Store, Table

MALFORMED_LINES = Table(
    "malformed_bank_lines", schemas.LINES, key=("file_name", "line_no")
)


def read_bank_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all bank files under a folder recursively, skipping report files."""
    return read_documents(spark, folder, f"{FILE_PREFIX}_*.dat")


def is_detail() -> Column:
    return DETAIL.matches() & DETAIL.field("bsb").rlike("[0-9]{3}-[0-9]{3}")


def classify_record() -> Column:
    return (
        when(is_detail(), "detail")
        .when(HEADER.matches(), "header")
        .when(FOOTER.matches(), "footer")
        .otherwise("bad")
    )


def parse_payment_records(lines: DataFrame) -> DataFrame:
    """Parse well-formed detail records into typed columns replacing `line`; drop other lines."""

    def parse_text_field(name: str) -> Column:
        return nullif(rtrim(DETAIL.field(name)), lit("")).alias(name)

    return lines.where(is_detail()).select(
        *(name for name in lines.columns if name != "line"),
        replace(DETAIL.field("bsb"), lit("-")).alias("bsb"),
        DETAIL.field("account_nr").alias("account_nr"),
        DETAIL.field("tran_code").try_cast("int").alias("tran_code"),
        DETAIL.field("amount_cents").try_cast("long").alias("amount_cents"),
        parse_text_field("title"),
        DETAIL.field("bank_flag").alias("bank_flag"),
        *map(parse_text_field, ("lodgement_nr", "trace", "remitter", "gst")),
    )


def scan_bank_files(lines: DataFrame, store: Store) -> DataFrame:
    """Quarantine the malformed lines in the store and return the payment records."""
    store.upsert(MALFORMED_LINES, lines.where(classify_record() == "bad"))
    store.commit()
    return parse_payment_records(lines)


def validate_files(lines: DataFrame) -> DataFrame:
    """Validate each file's structure and control totals as the bank would, in one aggregation."""
    kinds = "header", "detail", "footer", "bad"
    is_kind = {kind: col("kind") == kind for kind in kinds}
    counts = {kind: count_if(is_kind[kind]) for kind in kinds}
    amount = when(is_kind["detail"], DETAIL.field("amount_cents").try_cast("long"))
    has_credit_code = DETAIL.field("tran_code") == str(CREDIT_CODE)
    credit_total = total(amount, has_credit_code)
    debit_total = total(amount, ~has_credit_code)

    def occurs_only_at(kind: str, line_no: Column) -> Column:
        return (counts[kind] == 1) & (
            F.max(when(is_kind[kind], col("line_no"))) == line_no
        )

    def footer_field_equals(name: str, expected: Column | int) -> Column:
        return (
            F.max(when(is_kind["footer"], FOOTER.field(name).try_cast("long")))
            == expected
        )

    is_valid = (
        (counts["bad"] == 0)
        & (counts["detail"] > 0)
        & occurs_only_at("header", F.min("line_no"))
        & occurs_only_at("footer", F.max("line_no"))
        & (credit_total == debit_total)
        & footer_field_equals("net_cents", 0)
        & footer_field_equals("credit_cents", credit_total)
        & footer_field_equals("debit_cents", debit_total)
        & footer_field_equals("record_count", counts["detail"])
    )
    return (
        lines.withColumn("kind", classify_record())
        .groupBy("file_name")
        .agg(
            *(counts[kind].alias(f"{kind}_count") for kind in kinds),
            credit_total.alias("credit_cents"),
            debit_total.alias("debit_cents"),
            is_valid.alias("is_valid"),
        )
    )


def payouts_by_account(
    lines: DataFrame, merchants: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Aggregate payouts by account, setting `merchant_id` when the account has exactly one owner.

    Identical lines are deduplicated, because a file that was written twice was paid only once.
    """
    account_totals = (
        parse_payment_records(lines.select("line").distinct())
        .where(is_credit())
        .groupBy("bsb", "account_nr")
        .agg(
            count("*").alias("payment_count"), total("amount_cents").alias("paid_cents")
        )
    )
    owners = (
        get_known_accounts(merchants, ledger)
        .groupBy("bsb", "account")
        .agg(count("*").alias("owner_count"), F.min("merchant_id").alias("owner"))
    )
    return (
        account_totals.withColumn("account", normalized_account())
        .join(owners, ["bsb", "account"], "left")
        .select(
            *account_totals.columns,
            coalesce("owner_count", lit(0)).alias("owner_count"),
            when(col("owner_count") == 1, col("owner")).alias("merchant_id"),
        )
    )
