-- Converted deals with the products of the customer's evaluations on the booked day.
WITH d AS (
    SELECT DISTINCT deal_id, tenant, customer_id,
           CAST(customer_appointment_date AS DATE) AS aday,
           CAST(converted_at AS DATE) AS conversion_day, coalesce(total_price, 0) AS price
    FROM deals WHERE converted_at IS NOT NULL
), a AS (
    SELECT appointment_id, tenant, customer_id, CAST(start_date AS DATE) AS aday,
           CASE WHEN lower(service_name) LIKE '%lentes%' THEN 'Lentes'
                WHEN lower(service_name) LIKE '%protocolo%' THEN 'Protocolo'
                WHEN lower(service_name) LIKE '%harmoniza%' THEN 'HOF'
                WHEN lower(service_name) LIKE '%implant%' THEN 'Implante' END AS product
    FROM appointments
    WHERE service_budget IS TRUE
      AND (regexp_matches(lower(service_name), '(?s)avali.*(lentes|protocolo|harmoniz|implant)')
           OR lower(service_name) LIKE '%implant%')
)
SELECT d.deal_id, a.appointment_id, d.tenant, d.conversion_day,
       coalesce(a.product, 'Outros') AS product, CAST(d.price AS DECIMAL(18, 2)) AS price
FROM d LEFT JOIN a ON d.tenant = a.tenant AND d.customer_id = a.customer_id AND d.aday = a.aday
