-- The weekly verdict list for each of the last weekly as-of dates.
SELECT as_of, tenant, account_id, source_id, spend, attended, cost, colour, action
FROM ({weekly_history})
