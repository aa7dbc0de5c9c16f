-- Funnel detail with day, week-of-month and whole-range subtotals per tenant.
WITH f AS ({daily_funnel}),
r AS (
    SELECT *, date_trunc('month', day)::DATE AS month,
           CAST(least(ceil(dayofmonth(day) / 7.0), 4) AS INTEGER) AS week
    FROM f WHERE day BETWEEN DATE '{start}' AND DATE '{end}'
), g AS (
    SELECT tenant, 'detail' AS level, month, week, day, product, evaluations, attended,
           closings, revenue FROM r
    UNION ALL
    SELECT tenant, 'day', month, week, day, NULL, sum(evaluations), sum(attended), sum(closings),
           sum(revenue) FROM r GROUP BY tenant, month, week, day
    UNION ALL
    SELECT tenant, 'week', month, week, NULL, NULL, sum(evaluations), sum(attended), sum(closings),
           sum(revenue) FROM r GROUP BY tenant, month, week
    UNION ALL
    SELECT tenant, 'total', NULL, NULL, NULL, NULL, sum(evaluations), sum(attended), sum(closings),
           sum(revenue) FROM r GROUP BY tenant
)
SELECT tenant, level, month, week, day, product, CAST(evaluations AS BIGINT) AS evaluations,
       CAST(attended AS BIGINT) AS attended, CAST(closings AS BIGINT) AS closings, revenue,
       (CASE WHEN evaluations > 0 THEN (2 * 1000 * attended + evaluations) // (2 * evaluations) END) / 10.0 AS attendance_pct,
       (CASE WHEN attended > 0 THEN (2 * 1000 * closings + attended) // (2 * attended) END) / 10.0 AS conversion_pct
FROM g
