-- Daily evaluation-to-sale funnel per tenant, day and product over [start, as_of].
WITH ev AS (
    SELECT tenant, CAST(start_date AS DATE) AS day,
           CASE WHEN lower(service_name) LIKE '%lentes%' THEN 'Lentes'
                WHEN lower(service_name) LIKE '%protocolo%' THEN 'Protocolo'
                WHEN lower(service_name) LIKE '%harmoniza%' THEN 'HOF'
                WHEN lower(service_name) LIKE '%implant%' THEN 'Implante' END AS product,
           status_id
    FROM appointments
    WHERE service_budget IS TRUE
      AND regexp_matches(lower(service_name), '(?s)avali.*(lentes|protocolo|harmoniz|implant)')
      AND CAST(start_date AS DATE) BETWEEN DATE '{funnel_start}' AND DATE '{as_of}'
), eva AS (
    SELECT tenant, day, product, count(*) AS evaluations,
           count(*) FILTER (WHERE status_id = 5) AS attended,
           count(*) FILTER (WHERE status_id IN (6, 8)) AS no_shows
    FROM ev GROUP BY tenant, day, product
), d AS (
    SELECT DISTINCT deal_id, tenant, customer_id,
           CAST(customer_appointment_date AS DATE) AS aday,
           CAST(converted_at AS DATE) AS cday, coalesce(total_price, 0) AS price
    FROM deals
    WHERE converted_at IS NOT NULL
      AND CAST(converted_at AS DATE) BETWEEN DATE '{funnel_start}' AND DATE '{as_of}'
), ap AS (
    SELECT tenant, customer_id, CAST(start_date AS DATE) AS aday,
           CASE WHEN lower(service_name) LIKE '%lentes%' THEN 'Lentes'
                WHEN lower(service_name) LIKE '%protocolo%' THEN 'Protocolo'
                WHEN lower(service_name) LIKE '%harmoniza%' THEN 'HOF'
                WHEN lower(service_name) LIKE '%implant%' THEN 'Implante' END AS product
    FROM appointments
    WHERE service_budget IS TRUE
      AND (regexp_matches(lower(service_name), '(?s)avali.*(lentes|protocolo|harmoniz|implant)')
           OR lower(service_name) LIKE '%implant%')
), cl AS (
    SELECT d.tenant, d.cday AS day, coalesce(ap.product, 'Outros') AS product,
           count(DISTINCT d.deal_id) AS closings, sum(d.price) AS revenue
    FROM d LEFT JOIN ap
      ON d.tenant = ap.tenant AND d.customer_id = ap.customer_id AND d.aday = ap.aday
    GROUP BY 1, 2, 3
), keys AS (
    SELECT tenant, day, product FROM eva UNION SELECT tenant, day, product FROM cl
), j AS (
    SELECT k.tenant, k.day, k.product,
           coalesce(e.evaluations, 0) AS evaluations, coalesce(e.attended, 0) AS attended,
           coalesce(e.no_shows, 0) AS no_shows, coalesce(c.closings, 0) AS closings,
           coalesce(c.revenue, 0) AS revenue
    FROM keys k
    LEFT JOIN eva e ON k.tenant = e.tenant AND k.day = e.day
                   AND k.product IS NOT DISTINCT FROM e.product
    LEFT JOIN cl c ON k.tenant = c.tenant AND k.day = c.day
                  AND k.product IS NOT DISTINCT FROM c.product
)
SELECT tenant, day, product, evaluations, attended, no_shows,
       CASE WHEN evaluations > 0
            THEN ((2000 * attended + evaluations) // (2 * evaluations)) / 10.0 END AS attendance_pct,
       closings,
       CASE WHEN attended > 0 AND closings > 0
            THEN ((2000 * closings + attended) // (2 * attended)) / 10.0 END AS conversion_pct,
       CAST(revenue AS DOUBLE) AS revenue
FROM j
