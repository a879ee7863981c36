"""Expose the current books as tables for analysis, or export them as a new input directory."""

from copy import copy
from functools import partial

from tillsweep.errors import StorageError
from tillsweep.operators.parallel import run_in_parallel
from tillsweep.plans.banking.publishing import deliver
from tillsweep.plans.settlement.books import Books
from tillsweep.plans.settlement.runs import run_log
from tillsweep.sources.files import FileSystem
from tillsweep.sources.schemas import CARRIED_FORWARD_TABLES, INPUT_TABLES
from tillsweep.sources.tables import Tables, read_table


def get_live_tables(books: Books) -> Tables:
    """Return the input tables, with modified tables replaced by their versions in the books.

    No data is copied. The tables are pinned to the commit at which the books were opened, so later
    runs do not affect them.
    """
    tables = copy(books.tables)
    tables.transactions = books.transactions()
    tables.live_transactions = books.live_transactions()
    tables.archives = books.archives()
    tables.ledger = books.ledger()
    tables.run_log = run_log(books)
    tables.bank_files = books.bank_files()
    return tables


def write_snapshot(books: Books, folder: str) -> None:
    """Write the current state of all tables to `folder`, which must not already contain any.

    The snapshot can serve as the input directory for a new, empty store. It includes the bank file
    register and the archived months. The old store's pending documents are delivered first.
    Transactions are written last, so no job can run on an incomplete snapshot.
    """
    spark, source = books.store.spark, books.tables
    target = Tables(spark, folder)
    for path in map(target.path, (*INPUT_TABLES, *CARRIED_FORWARD_TABLES)):
        if FileSystem(spark, path).exists(path):
            raise StorageError(f"{path} exists already")
    deliver(books)

    updated_tables = {"ledger_entries": books.ledger(), "run_log": run_log(books)}
    writers = {name: df.write for name, df in updated_tables.items()}
    writers["bank_files"] = books.bank_files().write
    if books.archives():
        writers["archived_txns"] = books.archived().write.partitionBy("archive_month")
    for name in INPUT_TABLES.keys() - {"card_txns", *writers}:
        if FileSystem(spark, source.folder).exists(source.path(name)):
            writers[name] = read_table(
                spark, source.path(name), INPUT_TABLES[name]
            ).write
    run_in_parallel(
        spark,
        *(
            partial(writer.parquet, target.path(name))
            for name, writer in writers.items()
        ),
    )
    books.live_transactions().write.parquet(target.path("card_txns"))


def retire_store(books: Books, folder: str) -> None:
    """Write a snapshot and seal the store, so it cannot pay the same backlog as its replacement.

    Fails if another job has committed in the meantime, in which case the snapshot must not be used.
    """
    write_snapshot(books, folder)
    books.store.seal(f"its books have moved to {folder}")
