-- Daily spend, conversations and lead outcomes per ad account.
WITH a AS ({ad_daily})
SELECT tenant, account_id, day, count(DISTINCT source_id) FILTER (WHERE spend > 0) AS ads,
       CAST(sum(spend) AS BIGINT) AS spend, CAST(sum(conversations) AS BIGINT) AS conversations,
       CAST(sum(leads) AS BIGINT) AS leads, CAST(sum(booked) AS BIGINT) AS booked,
       CAST(sum(attended) AS BIGINT) AS attended, CAST(sum(sales) AS BIGINT) AS sales,
       CASE WHEN sum(leads) <> 0 THEN sum(spend) / sum(leads) END AS cpl,
       CASE WHEN sum(attended) <> 0 THEN sum(spend) / sum(attended) END AS cost_per_attended
FROM a GROUP BY tenant, account_id, day
