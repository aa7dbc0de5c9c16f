-- Leads and tracked leads per tenant and creation month from the start of the year.
WITH d AS (
    SELECT DISTINCT deal_id, tenant, date_trunc('month', created_at)::DATE AS month,
           (facebook_source_id IS NOT NULL OR facebook_wacl_id IS NOT NULL) AS tracked
    FROM deals
    WHERE created_at >= TIMESTAMP '{start} 00:00:00' AND CAST(created_at AS DATE) <= DATE '{as_of}'
), g AS (
    SELECT tenant, month, count(*) AS leads, count(*) FILTER (WHERE tracked) AS tracked
    FROM d GROUP BY tenant, month
)
SELECT tenant, month, leads, tracked,
       (CASE WHEN 2 * ((1000 * tracked) % leads) > leads THEN (1000 * tracked) // leads + 1
             WHEN 2 * ((1000 * tracked) % leads) = leads
                  THEN (1000 * tracked) // leads + ((1000 * tracked) // leads) % 2
             ELSE (1000 * tracked) // leads END) / 10.0 AS pct
FROM g
