"""Release transactions that a crashed run marked as paid without posting their ledger credit."""

from pyspark.sql import DataFrame

from tillsweep.functions.rules import is_credit
from tillsweep.operators.joins import lookup_join, with_merchant_id
from tillsweep.plans.feed.verdicts import to_unpaid_transactions
from tillsweep.plans.settlement.books import INGESTED, RELEASED_STAMPS, Books
from tillsweep.sources.scratch import materialize


def find_orphaned_transactions(settled: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return stamped transactions whose lodgement number has no matching ledger credit.

    Orphaned numbers are found first, by an anti join on the distinct lodgement numbers. The result
    is small, so the transactions can normally be filtered against it without a shuffle.
    """
    credited_numbers = ledger.where(is_credit()).select("lodgement_nr").distinct()
    stamped_numbers = settled.groupBy("lodgement_nr").count()
    orphaned_numbers = materialize(
        stamped_numbers.join(credited_numbers, "lodgement_nr", "left_anti")
    )
    return lookup_join(settled, orphaned_numbers, "lodgement_nr", "left_semi")


def release_orphans(books: Books) -> DataFrame:
    """Reset orphaned transactions to unsettled and return this repair's audit trail.

    The audit records themselves revoke the stamps and are committed atomically with the released
    rows, so every revocation is recorded and an interrupted repair is safe to rerun.
    """
    orphaned_txns = materialize(
        find_orphaned_transactions(books.settled(), books.ledger())
    )
    orphans_with_merchant = with_merchant_id(
        orphaned_txns, books.tables.terminals, "left"
    )
    audit_trail = books.store.append(
        RELEASED_STAMPS,
        orphans_with_merchant.withColumnRenamed("lodgement_nr", "old_lodgement_nr"),
    )
    books.store.append(INGESTED, to_unpaid_transactions(orphaned_txns))
    books.store.commit()
    return audit_trail
