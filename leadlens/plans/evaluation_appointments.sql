-- Every appointment classified as a quoted evaluation or not, with its product.
SELECT appointment_id, tenant, customer_id, CAST(start_date AS DATE) AS day,
       coalesce(service_budget IS TRUE
                AND regexp_matches(lower(service_name), '(?s)avali.*(lentes|protocolo|harmoniz|implant)'),
                false) AS is_evaluation,
       CASE WHEN lower(service_name) LIKE '%lentes%' THEN 'Lentes'
            WHEN lower(service_name) LIKE '%protocolo%' THEN 'Protocolo'
            WHEN lower(service_name) LIKE '%harmoniza%' THEN 'HOF'
            WHEN lower(service_name) LIKE '%implant%' THEN 'Implante' END AS product,
       coalesce(status_id = 5, false) AS attended,
       coalesce(status_id IN (6, 8), false) AS no_show
FROM appointments
