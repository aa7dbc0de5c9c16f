-- Stage totals per tenant over [start, end] without 'Outros', as shares of evaluations.
WITH f AS ({daily_funnel}),
s AS (
    SELECT tenant, sum(evaluations) AS e, sum(attended) AS a, sum(closings) AS c
    FROM f WHERE day BETWEEN DATE '{start}' AND DATE '{end}'
      AND (product IS NULL OR product <> 'Outros')
    GROUP BY tenant
), u AS (
    SELECT tenant, 'evaluations' AS stage, e AS stage_total, greatest(e, 1) AS base FROM s
    UNION ALL SELECT tenant, 'attended', a, CASE WHEN e = 0 THEN 1 ELSE e END FROM s
    UNION ALL SELECT tenant, 'closings', c, CASE WHEN e = 0 THEN 1 ELSE e END FROM s
)
SELECT tenant, stage, stage_total, (CASE WHEN base > 0 THEN (2 * 1000 * stage_total + base) // (2 * base) END) / 10.0 AS pct_of_evaluations
FROM u
