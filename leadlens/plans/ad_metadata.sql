-- One row per ad over all history: smallest account, greatest names, spend days.
SELECT tenant, source_id, min(account_id) AS account_id, max(ad_name) AS ad_name,
       max(ad_campaign_name) AS campaign,
       min(date) FILTER (WHERE total_spent > 0) AS first_spend_day,
       max(date) FILTER (WHERE total_spent > 0) AS last_spend_day
FROM ad_spend GROUP BY tenant, source_id
