"""Test input tables. All names, cards and bank accounts are synthetic."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.helpers import make_arrow_table, parse_ts
from tillsweep.sources.schemas import FEED, INPUT_TABLES

SETTINGS = {
    "ORGID": "1",
    "REELSEQUENCE": "01",
    "FICODE": "BNK",
    "HEADERDESCRIPTION": "SETTLEMENT",
    "FILLER": "999-999",
    "TRACE": "999-001100200300",
    "REMITTER": "CARD SETTLEMENTS",
    "GST": "00000000",
}

# Expected bank file from settling the small scheme on 30 January 2024.
_RECORD_SUFFIX = "999-001100200300CARD SETTLEMENTS00000000"
BANK_FILE = [
    "0                 01BNK       Example Card Services     999001SETTLEMENT  300124"
    + " " * 40,
    "1062-000012345678 500000002500HARBOUR CAFE                     F 202401300000001"
    + _RECORD_SUFFIX,
    "1033-123987654321 500000003100NORTHERN BEACHES NEWSAGENCY AND  F 202401300000002"
    + _RECORD_SUFFIX,
    "1999-001100200300 130000005600EXAMPLE CARD SERVICES            N 202401300000003"
    + _RECORD_SUFFIX,
    "7999-999            000000000000000056000000005600                        000003"
    + " " * 40,
]


def write_tables(input_dir: Path, tables: dict[str, list]) -> Path:
    """Write every input table as Parquet; tables not provided are written empty."""
    input_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            input_dir / f"{name}.parquet",
        )
    return input_dir


def parameters(**overrides: str | None) -> list[tuple]:
    """Return the app_parameters rows, omitting any setting overridden with None."""
    settings = {**SETTINGS, **overrides}
    return [
        ("DIRECTORY", "OUTPUT_DIRECTORY", "out", None, "Y"),
        ("VARIABLE", "FICODE", "OLD", None, "N"),
        *(
            ("VARIABLE", code, value, None, "Y")
            for code, value in settings.items()
            if value
        ),
    ]


def empty_scheme() -> dict[str, list]:
    """Return a scheme with configuration and reference data but no transactions."""
    return {
        "app_parameters": parameters(),
        "organisations": [
            (1, "999001", "100200300", "Example Card Services"),
            (2, None, None, "Other"),
        ],
        "reference_values": [("DMIN", "20.00"), ("dmin", "5")],
    }


def make_txn(
    txn_id, card, time, terminal, old_balance, amount, status="A", **overrides
) -> dict:
    """Build a transaction with consistent balances, downloaded one day after it occurred."""
    return {
        "txn_id": txn_id,
        "download_ts": parse_ts(time) + timedelta(days=1),
        "terminal_id": terminal,
        "card_id": f"6{card:016d}",
        "txn_ts": parse_ts(time),
        "old_cents": old_balance,
        "amount_cents": amount,
        "new_cents": old_balance - amount,
        "status": status,
        **overrides,
    }


def small_scheme() -> dict[str, list]:
    """Return a scheme with nine transactions and a $20 minimum payout.

    Only the first transaction is already loaded and settled.
    """
    feed = [
        make_txn(1, 1, "2024-01-28 09:00", "T1", 10000, 2500),
        make_txn(2, 1, "2024-01-29 09:00", "T1", 7500, 1500),
        make_txn(3, 1, "2024-01-29 10:00", "T2", 6000, 1000, status="E"),
        make_txn(4, 2, "2024-01-29 09:30", "T3", 8000, 3000),
        make_txn(5, 2, "2024-01-29 11:00", "T4", 9000, 2000),
        make_txn(6, 2, "2024-01-29 12:00", "T5", 7000, 5),
        make_txn(7, 2, "2024-01-29 13:00", "T3", 100, 100),
        make_txn(8, 3, "2024-01-29 14:00", "T6", 1000, -150),
        make_txn(9, 3, "2024-01-29 14:00", "TX", 1150, 400),
    ]
    return {
        **empty_scheme(),
        "txn_feed": feed,
        "card_txns": [{**feed[0], "lodgement_nr": "202401290000001"}],
        "merchants": [
            (1001, "Harbour Cafe", "062000", "12345678"),
            (
                1002,
                "Northern Beaches Newsagency and Gifts Pty Ltd",
                "033123",
                "987654321",
            ),
            (1003, "Exact Minimum", "082001", "555"),
            (1004, "Small Kiosk", "012003", "4444"),
            (1005, "Refund Only", "013004", "77"),
            (1006, "No Terminal", "014005", "88"),
        ],
        "terminals": [("T1", 1001), *((f"T{n}", 999 + n) for n in range(2, 7))],
    }


def edge_case_scheme(seed: int = 0) -> dict[str, list]:
    """Return a scheme with skewed keys, nulls, ties, duplicates, special characters and DST gaps."""
    rng = random.Random(seed)
    transactions = _edge_case_transactions(rng)
    loaded_txns = [row for n, row in enumerate(transactions) if n < 800 and n % 17]
    feed = [
        {name: row[name] for name in FEED}
        for row in transactions
        if rng.random() > 0.03
    ]
    feed += [_inject_nulls(rng, row, 0.1) for row in rng.sample(transactions, 90)]
    feed += [transactions[-1]] * 400
    ledger = [_edge_case_ledger_entry(rng) for _ in range(400)]
    ledger += [{**ledger[0], "created_ts": parse_ts("2024-01-31")}] * 150
    names = [
        "Straße 😀 " * 6,
        " padded ",
        "two\r\nlines",
        "",
        None,
        "商店",
        'The "Corner"',
    ]
    return {
        **empty_scheme(),
        "app_parameters": parameters(TRACE="short") * 2,
        "txn_feed": feed,
        "card_txns": loaded_txns,
        "ledger_entries": ledger + _balanced_day_rows(),
        "merchants": [
            (n, names[n % len(names)], *_edge_case_account(rng)) for n in range(-1, 30)
        ],
        "terminals": [
            ("T0", 1),
            ("T1", None),
            ("T2", 99),
            *((f"T{n}", n - 4) for n in range(3, 32)),
        ],
        "bank_archive": _edge_case_archive(),
        "card_reviews": [
            (str(n), _edge_case_timestamp(rng), rng.choice([0, 1, None]))
            for n in range(50)
        ],
        "run_log": [
            (3, parse_ts("2023-11-30 18:00"), None, "SUCCESS", None),
            (4, parse_ts("2024-01-05 19:00"), None, "FAILURE", None),
            (7, parse_ts("2024-01-05 18:00"), None, "SUCCESS", None),
            (8, None, None, None, None),
            (9, None, None, "SUCCESS", None),
        ],
    }


def _inject_nulls(rng, row: dict, null_rate: float) -> dict:
    return {
        name: None if rng.random() < null_rate else value for name, value in row.items()
    }


def _edge_case_timestamp(rng):
    offset_seconds = rng.choice([0, 0, 0.5, 60, 60.5, 600, 1200, 1800.25, 2400])
    if rng.random() < 0.25:
        # 02:10 on 1 October 2023 falls in a daylight saving gap in the test time zone.
        boundary_times = (
            "2023-10-01 02:10",
            "1969-12-31 23:59",
            "2024-01-31 23:50",
            "2024-02-28 18:00",
        )
        return parse_ts(rng.choice([*boundary_times, "2024-03-02 00:00"])) + timedelta(
            seconds=offset_seconds
        )
    return parse_ts("2023-11-25 12:00") + timedelta(
        days=rng.randrange(97), seconds=offset_seconds
    )


def _edge_case_lodgement_nr(rng) -> str:
    day = rng.choice(["20240105", "20240131", "20240228", "20240229"])
    return rng.choice(
        [f"{day}{rng.randrange(1, 12):07d}", "202401050000001", f"{day}99x", ""]
    )


def _edge_case_account(rng) -> tuple:
    if rng.random() < 0.2:
        return rng.choice(["06200", "062000\n", "٠٦٢٠٠٠", None]), rng.choice(
            ["1", None, ""]
        )
    return "062000", rng.choice(["0", "", "00"]) + str(
        rng.choice([0, 1234567890, *range(1, 900)])
    )


def _edge_case_transactions(rng) -> list[dict]:
    rows, txn_id = [], -70
    for _ in range(900):
        txn_id += rng.choice([1] * 30 + [2, 3, 64, 1000])
        row = {
            "download_ts": _edge_case_timestamp(rng),
            "terminal_id": rng.choice(
                ["T0", "T0", "T0", " t5 ", *[f"T{rng.randrange(35)}"] * 4]
            ),
            "card_id": rng.choice(
                ["7", "7", "7", "007", "", *[str(rng.randrange(50))] * 4]
            ),
            "txn_ts": _edge_case_timestamp(rng),
            "old_cents": rng.choice([0, 500, 500, 1000, -20]),
            "amount_cents": rng.choice(
                [500, 500, 500, 5, 0, -150, 2000, rng.choice([1] * 9 + [10**7])]
            ),
            "new_cents": rng.choice([0, 500, 500, 1000]),
            "status": rng.choice("AAAEea"),
            "error_code": rng.choice([None] * 8 + ["X", ""]),
            "lodgement_nr": rng.choice([None, _edge_case_lodgement_nr(rng)]),
        }
        rows.append({"txn_id": txn_id, **_inject_nulls(rng, row, 0.04)})
    return rows


def _edge_case_ledger_entry(rng) -> dict:
    merchant_id = rng.choice([1, rng.randrange(32), rng.randrange(32)])
    account = (
        _edge_case_account(rng) if rng.random() < 0.3 else ("033123", str(merchant_id))
    )
    entry = {
        "record_type": 1,
        "bsb": account[0],
        "account_nr": account[1],
        "tran_code": rng.choice([50] * 6 + [13, 99]),
        "amount_cents": rng.choice([500] * 8 + [0, -150, 2500, 2501, 10**11]),
        "merchant_id": merchant_id,
        "title": rng.choice(["Große Straße " * 3, "a\nb", "😀"]),
        "bank_flag": " F ",
        "lodgement_nr": _edge_case_lodgement_nr(rng),
        "trace": "trace",
        "remitter": "remitter",
        "gst": "0",
        "created_ts": _edge_case_timestamp(rng),
    }
    return _inject_nulls(rng, entry, 0.03)


def _balanced_day_rows() -> list[tuple]:
    """Return a balanced day of ledger rows whose titles could break fixed-width formatting."""
    created_ts = parse_ts("2023-11-01 18:00")
    return [
        (
            1,
            "062000",
            "7",
            50,
            40,
            1,
            "ß" * 32,
            " F ",
            "202311010000001",
            None,
            "r",
            "g",
            created_ts,
        ),
        (
            1,
            "062000",
            "08",
            50,
            0,
            2,
            "a\r\nb😀",
            None,
            "202311010000001",
            "t",
            "r",
            "g",
            created_ts,
        ),
        (
            1,
            "999001",
            "9",
            13,
            40,
            1,
            None,
            " N ",
            "202311010000002",
            "t\n",
            "r",
            "g",
            created_ts,
        ),
    ]


def _edge_case_archive() -> list[tuple]:
    """Return archive rows for a valid bank file and several deliberately corrupted variants."""
    header, credit, *other_records, footer = BANK_FILE
    lines_by_tag = {
        "sound": BANK_FILE,
        "twice": BANK_FILE * 2,
        "headless": BANK_FILE[1:],
        "reversed": BANK_FILE[::-1],
        "hollow": [header, footer],
        "altered": [header, credit.replace("2500", "2600"), *other_records, footer],
        "lettered": [header, credit.replace("2500", "25OO"), *other_records, footer],
        "miscounted": [*BANK_FILE[:-1], footer.replace("000003", "000004")],
        "emoji": [header, credit.replace("H", "😀"), *other_records, footer],
        "junk": ["", credit[:-1], credit + " ", "x" * 2000],
    }
    return [
        (f"DS_30012024_{tag}.dat", line_no, line)
        for tag, lines in lines_by_tag.items()
        for line_no, line in enumerate(lines, 1)
    ]
