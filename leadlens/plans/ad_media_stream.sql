-- Spend and conversations per ad and day over every date (the ad media stream's result).
SELECT tenant, source_id, date AS day,
       CAST(round(sum(coalesce(total_spent, 0)), 0) AS BIGINT) AS spend,
       CAST(sum(coalesce(started_messages, 0)) AS BIGINT) AS conversations
FROM (SELECT DISTINCT * FROM ad_spend) GROUP BY tenant, source_id, date
