"""Input table schemas, mapping column names to Spark types. Amounts are integer cents."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

FEED = {
    "txn_id": "bigint",
    "download_ts": "timestamp_ntz",
    "terminal_id": "string",
    "card_id": "string",
    "txn_ts": "timestamp_ntz",
    "old_cents": "bigint",
    "amount_cents": "bigint",
    "new_cents": "bigint",
    "status": "string",
    "error_code": "string",
}
TRANSACTIONS = {**FEED, "lodgement_nr": "string"}
LEDGER = {
    "record_type": "int",
    "bsb": "string",
    "account_nr": "string",
    "tran_code": "int",
    "amount_cents": "bigint",
    "merchant_id": "bigint",
    "title": "string",
    "bank_flag": "string",
    "lodgement_nr": "string",
    "trace": "string",
    "remitter": "string",
    "gst": "string",
    "created_ts": "timestamp_ntz",
}
MERCHANTS = {
    "merchant_id": "bigint",
    "merchant_name": "string",
    "bsb": "string",
    "account_nr": "string",
}
TERMINALS = {"terminal_id": "string", "merchant_id": "bigint"}
LINES = {"file_name": "string", "line_no": "bigint", "line": "string"}
CARD_REVIEWS = {
    "card_id": "string",
    "reviewed_ts": "timestamp_ntz",
    "confirmed_fraud": "int",
}
TXN_REVIEWS = {
    "txn_id": "bigint",
    "reviewed_ts": "timestamp_ntz",
    "confirmed_misuse": "int",
}
RUN_LOG = {
    "run_id": "bigint",
    "start_ts": "timestamp_ntz",
    "end_ts": "timestamp_ntz",
    "outcome": "string",
    "remarks": "string",
}
PARAMETERS = {
    "kind": "string",
    "code": "string",
    "value": "string",
    "description": "string",
    "active": "string",
    "audit_ts": "timestamp_ntz",
}
ORGANISATIONS = {
    "org_id": "bigint",
    "bsb": "string",
    "account_nr": "string",
    "title": "string",
}
REFERENCE_VALUES = {"reference_id": "string", "value": "string"}
BANK_FILES = {
    "file_name": "string",
    "business_date": "date",
    "first_lodgement_nr": "string",
    "last_lodgement_nr": "string",
    "record_count": "bigint",
    "credit_cents": "bigint",
    "debit_cents": "bigint",
    "sha256": "string",
    "withdrawn": "boolean",
}
ARCHIVE = {**TRANSACTIONS, "archive_month": "date"}

INPUT_TABLES = {
    "txn_feed": FEED,
    "bulk_feed": FEED,
    "card_txns": TRANSACTIONS,
    "ledger_entries": LEDGER,
    "merchants": MERCHANTS,
    "terminals": TERMINALS,
    "bank_archive": LINES,
    "card_reviews": CARD_REVIEWS,
    "partner_txns": FEED,
    "txn_reviews": TXN_REVIEWS,
    "run_log": RUN_LOG,
    "app_parameters": PARAMETERS,
    "organisations": ORGANISATIONS,
    "reference_values": REFERENCE_VALUES,
}
# Additional tables found only in a snapshot of the books, not in other input folders.
CARRIED_FORWARD_TABLES = {"bank_files": BANK_FILES, "archived_txns": ARCHIVE}


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select only the schema's columns, in order, and cast them to the declared types."""
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) `{name}`" for name, dtype in schema.items())
    )
