SELECT merchant_id, total_cents, ${minimum_cents} AS minimum_cents,
    if(above_minimum, 0, ${minimum_cents} + 1 - total_cents) AS shortfall_cents
FROM ${merchant_totals}
