"""Property-based test that replayed payments follow the settlement rules for any period and minimum."""

from datetime import date, timedelta

from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.helpers import make_df, collect_rows
from tests.schemes import make_txn
from tillsweep.operators.calendar import Period
from tillsweep.plans.accounting.replay import compare_minimums, replay_payments
from tillsweep.sources.schemas import TERMINALS, TRANSACTIONS

FIRST_DAY = date(2024, 2, 25)
MONTH_END = date(2024, 2, 29)

# (day offset from FIRST_DAY, merchant ID, amount in cents)
DELIVERY_STRATEGY = st.lists(
    st.tuples(st.integers(-2, 9), st.integers(1, 3), st.integers(-4, 8)), min_size=9
)


@settings(max_examples=6, deadline=None, database=None)
@given(deliveries=DELIVERY_STRATEGY, days=st.integers(0, 8), minimum=st.integers(0, 10))
@example(deliveries=[(0, 1, 5), (1, 1, 1), (1, 2, 5)], days=2, minimum=5)
@example(deliveries=[(0, 1, 5), (4, 2, 1), (4, 3, -1), (5, 3, 7)], days=6, minimum=5)
def test_replay_matches_day_by_day_settlement(spark, deliveries, days, minimum):
    period = Period(FIRST_DAY, FIRST_DAY + timedelta(days))
    unpaid = {1: [], 2: [], 3: []}
    expected_payments = []
    expected_held = []
    for day_index, day in enumerate(period.days()):
        for merchant, amounts in unpaid.items():
            amounts += [
                c for n, m, c in deliveries if (max(n, 0), m) == (day_index, merchant)
            ]
            if sum(amounts) > (0 if day == MONTH_END else minimum):
                expected_payments.append((day, merchant, sum(amounts), len(amounts)))
                amounts.clear()
        expected_held.append(
            (day, sum(max(sum(amounts), 0) for amounts in unpaid.values()))
        )

    rows = [
        make_txn(0, 1, str(FIRST_DAY + timedelta(n - 1)), f"T{m}", 0, c)
        for n, m, c in deliveries
    ]
    owners_df = make_df(
        spark, TERMINALS, [(f"T{merchant}", merchant) for merchant in unpaid]
    )
    inputs = make_df(spark, TRANSACTIONS, rows), owners_df, period
    assert collect_rows(replay_payments(*inputs, minimum)) == expected_payments
    assert (
        collect_rows(
            compare_minimums(*inputs, [minimum]), "business_date", "held_cents"
        )
        == expected_held
    )
