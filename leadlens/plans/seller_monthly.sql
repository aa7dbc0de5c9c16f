-- Monthly orders, revenue and customers per seller whose total revenue reaches 50,000.
WITH o AS (
    SELECT order_id, tenant, customer_id, total_price,
           regexp_replace(seller_name, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g') AS seller,
           date_trunc('month', created_at)::DATE AS month
    FROM crm_orders
    WHERE status IS NOT NULL AND status NOT IN ('CANCELED', 'ABANDONMENT') AND total_price > 0
      AND CAST(created_at AS DATE) BETWEEN DATE '{team_start}' AND DATE '{as_of}'
), k AS (
    SELECT * FROM o
    WHERE seller IS NOT NULL
      AND NOT regexp_matches(lower(seller), '(?s)cl.*nica|renegocia|administrador')
), g AS (
    SELECT tenant, seller, month, count(DISTINCT order_id) AS orders,
           sum(total_price) AS revenue, count(DISTINCT customer_id) AS customers
    FROM k GROUP BY 1, 2, 3
)
SELECT tenant, seller, month, orders, CAST(revenue AS DECIMAL(28, 2)) AS revenue, customers
FROM g
WHERE (tenant, seller) IN (SELECT tenant, seller FROM g GROUP BY 1, 2 HAVING sum(revenue) >= 50000)
