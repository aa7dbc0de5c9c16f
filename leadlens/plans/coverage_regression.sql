-- Coverage of [as_of - 7, as_of] against [as_of - 14, as_of - 7) per tenant.
WITH d AS (
    SELECT DISTINCT deal_id, tenant, CAST(created_at AS DATE) AS day,
           (facebook_source_id IS NOT NULL OR facebook_wacl_id IS NOT NULL) AS tracked
    FROM deals
    WHERE CAST(created_at AS DATE) BETWEEN DATE '{as_of}' - INTERVAL 14 DAY AND DATE '{as_of}'
), g AS (
    SELECT tenant,
           count(*) FILTER (WHERE day >= DATE '{as_of}' - INTERVAL 7 DAY) AS recent_leads,
           count(*) FILTER (WHERE day >= DATE '{as_of}' - INTERVAL 7 DAY AND tracked) AS recent_tracked,
           count(*) FILTER (WHERE day < DATE '{as_of}' - INTERVAL 7 DAY) AS previous_leads,
           count(*) FILTER (WHERE day < DATE '{as_of}' - INTERVAL 7 DAY AND tracked) AS previous_tracked
    FROM d GROUP BY tenant
), r AS (
    SELECT *,
           CASE WHEN recent_leads > 0 THEN
             CASE WHEN 2 * ((1000 * recent_tracked) % recent_leads) > recent_leads
                    THEN (1000 * recent_tracked) // recent_leads + 1
                  WHEN 2 * ((1000 * recent_tracked) % recent_leads) = recent_leads
                    THEN (1000 * recent_tracked) // recent_leads
                         + ((1000 * recent_tracked) // recent_leads) % 2
                  ELSE (1000 * recent_tracked) // recent_leads END END AS rt,
           CASE WHEN previous_leads > 0 THEN
             CASE WHEN 2 * ((1000 * previous_tracked) % previous_leads) > previous_leads
                    THEN (1000 * previous_tracked) // previous_leads + 1
                  WHEN 2 * ((1000 * previous_tracked) % previous_leads) = previous_leads
                    THEN (1000 * previous_tracked) // previous_leads
                         + ((1000 * previous_tracked) // previous_leads) % 2
                  ELSE (1000 * previous_tracked) // previous_leads END END AS pt
    FROM g
)
SELECT tenant, recent_leads, recent_tracked, rt / 10.0 AS recent_pct,
       previous_leads, previous_tracked, pt / 10.0 AS previous_pct,
       coalesce(pt - rt > 100, false) AS alert
FROM r
