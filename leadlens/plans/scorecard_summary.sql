-- Verdict counts per tenant and totals over all scorecard rows.
WITH s AS ({scorecard})
SELECT tenant,
       count(*) FILTER (WHERE colour = 'green') AS green,
       count(*) FILTER (WHERE colour = 'yellow') AS yellow,
       count(*) FILTER (WHERE colour = 'red') AS red,
       count(*) FILTER (WHERE colour = 'tracking') AS tracking,
       count(*) FILTER (WHERE colour = 'learning') AS learning,
       count(*) AS ads, CAST(sum(spend) AS BIGINT) AS spend, CAST(sum(attended) AS BIGINT) AS attended,
       CAST(sum(sales) AS BIGINT) AS sales, CAST(sum(leads) AS BIGINT) AS leads,
       CASE WHEN sum(attended) <> 0 THEN sum(spend) / sum(attended) END AS mean_cost
FROM s GROUP BY tenant
