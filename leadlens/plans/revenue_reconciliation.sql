-- Deals converted in [{start}, {as_of}] against their orders, and valid orders without a deal.
WITH v AS ({valid_orders}),
d AS (
    SELECT DISTINCT deal_id, tenant, customer_id, CAST(customer_appointment_date AS DATE) AS visit,
           CAST(converted_at AS DATE) AS day, coalesce(total_price, 0) AS deal_price
    FROM deals WHERE converted_at IS NOT NULL
), l AS (
    SELECT DISTINCT d.deal_id, d.day, o.order_id, o.tenant
    FROM d JOIN appointments a ON a.tenant = d.tenant AND a.customer_id = d.customer_id
                              AND CAST(a.start_date AS DATE) = d.visit
           JOIN crm_orders o ON o.order_id = a.order_id AND o.tenant = d.tenant
), s AS (
    SELECT l.deal_id, count(*) AS matched, count(v.order_id) AS valid, coalesce(sum(v.total_price), 0) AS total
    FROM l LEFT JOIN v ON v.order_id = l.order_id AND v.tenant = l.tenant GROUP BY l.deal_id
)
SELECT d.tenant, d.deal_id, NULL::BIGINT AS order_id, d.day, d.deal_price, coalesce(s.total, 0) AS order_total,
       CASE WHEN s.deal_id IS NULL THEN 'no_order' WHEN valid = 0 THEN 'void_order'
            WHEN total = deal_price THEN 'equal' ELSE 'different' END AS status
FROM d LEFT JOIN s USING (deal_id)
WHERE d.day BETWEEN DATE '{start}' AND DATE '{as_of}'
UNION ALL
SELECT tenant, NULL, order_id, day, 0, total_price, 'no_deal'
FROM v WHERE day BETWEEN DATE '{start}' AND DATE '{as_of}'
         AND NOT EXISTS (SELECT 1 FROM l WHERE l.order_id = v.order_id AND l.tenant = v.tenant)
