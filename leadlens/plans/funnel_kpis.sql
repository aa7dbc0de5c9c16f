-- Headline funnel figures per tenant over [start, end], all products.
WITH f AS ({daily_funnel}),
s AS (
    SELECT tenant, sum(evaluations) AS evaluations, sum(attended) AS attended,
           sum(closings) AS closings, sum(revenue) AS revenue
    FROM f WHERE day BETWEEN DATE '{start}' AND DATE '{end}' GROUP BY tenant
)
SELECT tenant, evaluations, attended, closings, revenue,
       (CASE WHEN evaluations > 0 THEN (2 * 1000 * attended + evaluations) // (2 * evaluations) END) / 10.0 AS attendance_pct,
       (CASE WHEN attended > 0 THEN (2 * 1000 * closings + attended) // (2 * attended) END) / 10.0 AS conversion_pct,
       CASE WHEN closings > 0 THEN revenue / closings END AS ticket,
       coalesce(attendance_pct >= 50, false) AS attendance_ok,
       coalesce(conversion_pct >= 50, false) AS conversion_ok
FROM s
