-- Leads whose ad id has no ad-spend row of the same tenant.
WITH d AS (
    SELECT DISTINCT * FROM deals
    WHERE facebook_source_id IS NOT NULL
      AND CAST(created_at AS DATE) BETWEEN DATE '{as_of}' - INTERVAL 130 DAY AND DATE '{as_of}'
)
SELECT tenant, facebook_source_id AS source_id, count(*) AS leads,
       CAST(min(created_at) AS DATE) AS first_day, CAST(max(created_at) AS DATE) AS last_day
FROM d
WHERE NOT EXISTS (SELECT 1 FROM ad_spend s
                  WHERE s.tenant = d.tenant AND s.source_id = d.facebook_source_id)
GROUP BY 1, 2
