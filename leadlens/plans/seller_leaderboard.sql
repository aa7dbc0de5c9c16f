-- Ranked sellers per tenant over the months of [start, end], with a total row.
WITH m AS ({seller_monthly}),
p AS (
    SELECT tenant, seller, sum(orders) AS orders, sum(revenue) AS revenue,
           sum(customers) AS customer_months
    FROM m WHERE month BETWEEN date_trunc('month', DATE '{start}') AND date_trunc('month', DATE '{end}')
    GROUP BY 1, 2
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY tenant ORDER BY revenue DESC, seller) AS INTEGER) AS position,
           CASE WHEN max(revenue) OVER (PARTITION BY tenant) <> 0
                THEN CAST(revenue AS DOUBLE) / max(revenue) OVER (PARTITION BY tenant) END AS share_of_leader
    FROM p
), u AS (
    SELECT tenant, seller, position, orders, revenue, customer_months, share_of_leader FROM r
    UNION ALL
    SELECT tenant, NULL, NULL, sum(orders), sum(revenue), sum(customer_months), NULL
    FROM r GROUP BY tenant
)
SELECT tenant, seller, position, CAST(orders AS BIGINT) AS orders, CAST(revenue AS DOUBLE) AS revenue,
       CAST(customer_months AS BIGINT) AS customer_months,
       CASE WHEN orders = 0 THEN 0.0 ELSE CAST(revenue AS DOUBLE) / orders END AS ticket,
       share_of_leader
FROM u
