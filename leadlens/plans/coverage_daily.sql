-- Leads and tracked leads per tenant and creation day over [as_of - 30, as_of].
WITH d AS (
    SELECT DISTINCT deal_id, tenant, CAST(created_at AS DATE) AS day,
           (facebook_source_id IS NOT NULL OR facebook_wacl_id IS NOT NULL) AS tracked
    FROM deals
    WHERE CAST(created_at AS DATE) BETWEEN DATE '{as_of}' - INTERVAL 30 DAY AND DATE '{as_of}'
), g AS (
    SELECT tenant, day, count(*) AS leads, count(*) FILTER (WHERE tracked) AS tracked
    FROM d GROUP BY tenant, day
)
SELECT tenant, day, leads, tracked,
       (CASE WHEN 2 * ((1000 * tracked) % leads) > leads THEN (1000 * tracked) // leads + 1
             WHEN 2 * ((1000 * tracked) % leads) = leads
                  THEN (1000 * tracked) // leads + ((1000 * tracked) // leads) % 2
             ELSE (1000 * tracked) // leads END) / 10.0 AS pct
FROM g
