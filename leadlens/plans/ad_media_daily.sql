-- Spend (rounded after summing partial syncs) and conversations per ad and day.
WITH s AS (
    SELECT DISTINCT * FROM ad_spend
    WHERE date BETWEEN DATE '{as_of}' - INTERVAL 130 DAY AND DATE '{as_of}'
)
SELECT tenant, source_id, date AS day,
       CAST(round(sum(coalesce(total_spent, 0)), 0) AS BIGINT) AS spend,
       CAST(sum(coalesce(started_messages, 0)) AS BIGINT) AS conversations
FROM s GROUP BY tenant, source_id, date
