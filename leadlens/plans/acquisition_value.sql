-- Cohorts of customers by first lead: orders so far, by months since that lead.
WITH f AS (
    SELECT tenant, customer_id, CAST(created_at AS DATE) AS since, date_trunc('month', created_at)::DATE AS cohort_month,
           deal_origin_name AS origin
    FROM (SELECT *, row_number() OVER (PARTITION BY tenant, customer_id ORDER BY created_at, deal_id) AS n
          FROM deals WHERE customer_id IS NOT NULL)
    WHERE n = 1 AND CAST(created_at AS DATE) <= DATE '{as_of}'
), c AS (
    SELECT tenant, cohort_month, origin, count(*) AS customers FROM f GROUP BY ALL
), g AS (
    SELECT c.*, unnest(range(datediff('month', cohort_month, DATE '{as_of}') + 1)) AS months_since FROM c
), o AS (
    SELECT f.*, datediff('month', f.cohort_month, v.month) AS age, v.total_price
    FROM f JOIN ({valid_orders}) v ON v.tenant = f.tenant AND v.customer_id = f.customer_id
                                  AND v.day BETWEEN f.since AND DATE '{as_of}'
)
SELECT g.tenant, g.cohort_month, g.origin, g.months_since, g.customers,
       count(DISTINCT o.customer_id) AS buyers, CAST(coalesce(sum(o.total_price), 0) AS DOUBLE) AS revenue,
       CAST(coalesce(sum(o.total_price), 0) AS DOUBLE) / g.customers AS revenue_per_customer
FROM g LEFT JOIN o ON o.tenant = g.tenant AND o.cohort_month = g.cohort_month
                  AND o.origin IS NOT DISTINCT FROM g.origin AND o.age <= g.months_since
GROUP BY g.tenant, g.cohort_month, g.origin, g.months_since, g.customers
