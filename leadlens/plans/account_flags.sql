-- Per ad account: calibration flag, ads and spend over the retained days.
WITH s AS (SELECT DISTINCT * FROM ad_spend),
per AS (
    SELECT account_id, count(DISTINCT source_id) AS ads,
           sum(coalesce(total_spent, 0)) FILTER (
               WHERE date BETWEEN DATE '{as_of}' - INTERVAL 130 DAY AND DATE '{as_of}') AS spend
    FROM s GROUP BY account_id
)
SELECT a.tenant, a.account_id,
       regexp_replace(a.account_name, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g') AS account_name,
       coalesce(a.is_calibrated, false) AS calibrated,
       NOT coalesce(a.is_calibrated, false) AS limits_warning,
       coalesce(p.ads, 0) AS ads, CAST(coalesce(p.spend, 0) AS DOUBLE) AS spend
FROM ad_accounts a LEFT JOIN per p USING (account_id)
