-- Every service name per tenant with how the evaluation and product rules read it.
SELECT tenant, service_name, count(*) AS appointment_count,
       count(*) FILTER (WHERE service_budget IS TRUE) AS budget_count,
       coalesce(regexp_matches(lower(service_name), '(?s)avali.*(lentes|protocolo|harmoniz|implant)'),
                false) AS evaluation_name,
       CASE WHEN lower(service_name) LIKE '%lentes%' THEN 'Lentes'
            WHEN lower(service_name) LIKE '%protocolo%' THEN 'Protocolo'
            WHEN lower(service_name) LIKE '%harmoniza%' THEN 'HOF'
            WHEN lower(service_name) LIKE '%implant%' THEN 'Implante' END AS product
FROM appointments GROUP BY tenant, service_name
