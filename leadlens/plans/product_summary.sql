-- Four named products per active tenant over [start, end], zero-filled.
WITH f AS ({daily_funnel}),
r AS (SELECT * FROM f WHERE day BETWEEN DATE '{start}' AND DATE '{end}'),
t AS (SELECT DISTINCT tenant FROM r),
p AS (SELECT * FROM (VALUES ('Lentes'), ('Protocolo'), ('HOF'), ('Implante')) v(product)),
s AS (SELECT tenant, product, sum(evaluations) AS e, sum(attended) AS a, sum(closings) AS c,
             sum(revenue) AS rv FROM r GROUP BY tenant, product),
j AS (
    SELECT t.tenant, p.product, coalesce(s.e, 0) AS evaluations, coalesce(s.a, 0) AS attended,
           coalesce(s.c, 0) AS closings, coalesce(s.rv, 0) AS revenue
    FROM t CROSS JOIN p LEFT JOIN s ON s.tenant = t.tenant AND s.product = p.product
)
SELECT tenant, product, evaluations, attended, closings, revenue,
       CAST((CASE WHEN evaluations > 0 THEN (2 * 100 * attended + evaluations) // (2 * evaluations) END) AS DOUBLE) AS attendance_pct,
       CAST((CASE WHEN attended > 0 THEN (2 * 100 * closings + attended) // (2 * attended) END) AS DOUBLE) AS conversion_pct,
       CASE WHEN closings > 0 THEN revenue / closings END AS ticket
FROM j
