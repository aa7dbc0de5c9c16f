-- Weekly headline per calibrated account with its tenant's coverage alert.
WITH w AS ({weekly_scorecard}), r AS ({coverage_regression}),
per AS (SELECT account_id, count(*) AS ads, sum(spend) AS spend, sum(attended) AS attended,
               sum(sales) AS sales FROM w GROUP BY account_id)
SELECT a.tenant, a.account_id,
       CAST(DATE '{as_of}' - INTERVAL 21 DAY AS DATE) AS window_start,
       CAST(DATE '{as_of}' - INTERVAL 8 DAY AS DATE) AS window_end,
       CAST(coalesce(per.ads, 0) AS BIGINT) AS ads, CAST(coalesce(per.spend, 0) AS BIGINT) AS spend,
       CAST(coalesce(per.attended, 0) AS BIGINT) AS attended,
       CAST(coalesce(per.sales, 0) AS BIGINT) AS sales,
       r.recent_pct AS recent_coverage, r.previous_pct AS previous_coverage,
       coalesce(r.alert, false) AS alert
FROM ad_accounts a
LEFT JOIN per ON per.account_id = a.account_id
LEFT JOIN r ON r.tenant = a.tenant
WHERE a.is_calibrated IS TRUE
