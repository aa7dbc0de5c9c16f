-- Orders that count as sales, with the seller name trimmed of white space.
SELECT order_id, tenant, customer_id,
       regexp_replace(seller_name, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g') AS seller,
       CAST(created_at AS DATE) AS day, date_trunc('month', created_at)::DATE AS month,
       total_price
FROM crm_orders
WHERE status IS NOT NULL AND status NOT IN ('CANCELED', 'ABANDONMENT') AND total_price > 0
