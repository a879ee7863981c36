-- Settles the outer tables backlog (transactions) on run (at most one business_date).
WITH totals AS (
    SELECT merchant_id, merchant_name[:32] AS title, bsb, account_nr, count(*) AS txn_count,
        coalesce(sum(amount_cents), 0)::BIGINT AS total_cents
    FROM backlog JOIN terminals USING (terminal_id) JOIN merchants USING (merchant_id)
    WHERE lodgement_nr IS NULL
    GROUP BY ALL
), decided AS (
    SELECT business_date, totals.*,
        CASE
            WHEN total_cents <= 0 THEN 'not_positive'
            WHEN total_cents <= ${minimum_cents} AND business_date <> last_day(business_date)
                THEN 'below_minimum'
            WHEN NOT ${has_sound_account} THEN 'bad_account'
            WHEN total_cents <= ${minimum_cents} THEN 'swept'
            ELSE 'paid'
        END AS outcome
    FROM totals, run
), used AS (
    SELECT coalesce(max(lodgement_nr[9:])::BIGINT, 0) AS counter
    FROM (SELECT lodgement_nr FROM ledger_entries UNION SELECT lodgement_nr FROM card_txns), run
    WHERE lodgement_nr SIMILAR TO strftime(business_date, '%Y%m%d[0-9]{7}')
)
SELECT decided.*,
    CASE WHEN outcome IN ('paid', 'swept') THEN strftime(business_date, '%Y%m%d') || printf(
        '%07d', counter + count(*) FILTER (outcome IN ('paid', 'swept')) OVER (ORDER BY merchant_id)
    ) END AS lodgement_nr
FROM decided, used
