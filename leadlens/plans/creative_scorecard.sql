-- The scorecard judged per creative over [start, end], copies summed first.
WITH a AS ({ad_daily}),
ads AS (
    SELECT tenant, source_id, account_id, ad_name, campaign, creative_key, first_spend_day,
           CASE WHEN upper(coalesce(campaign, '')) LIKE '%CADASTRO%' OR upper(coalesce(campaign, '')) LIKE '%TYPEBO%' THEN 'form' WHEN upper(coalesce(campaign, '')) LIKE '%[MSG%' OR upper(coalesce(campaign, '')) LIKE '%MSG]%' OR upper(coalesce(campaign, '')) LIKE '%WHAT%' OR upper(coalesce(campaign, '')) LIKE '%DIRECT%' THEN 'message' ELSE 'other' END AS funnel,
           coalesce(sum(spend) FILTER (WHERE day BETWEEN DATE '{start}' AND DATE '{end}'), 0) AS spend,
           coalesce(sum(spend) FILTER (WHERE day BETWEEN DATE '{as_of}' - INTERVAL 7 DAY
                                       AND DATE '{as_of}'), 0) AS recent_spend,
           coalesce(sum(conversations) FILTER (WHERE day BETWEEN DATE '{start}' AND DATE '{end}'), 0) AS conversations,
           coalesce(sum(leads) FILTER (WHERE day BETWEEN DATE '{start}' AND DATE '{end}'), 0) AS leads,
           coalesce(sum(booked) FILTER (WHERE day BETWEEN DATE '{start}' AND DATE '{end}'), 0) AS booked,
           coalesce(sum(attended) FILTER (WHERE day BETWEEN DATE '{start}' AND DATE '{end}'), 0) AS attended,
           coalesce(sum(sales) FILTER (WHERE day BETWEEN DATE '{start}' AND DATE '{end}'), 0) AS sales
    FROM a GROUP BY 1, 2, 3, 4, 5, 6, 7
), g AS (
    SELECT tenant, creative_key, count(*) AS instances,
           arg_min(account_id, source_id) AS account_id, arg_min(ad_name, source_id) AS ad_name,
           arg_min(campaign, source_id) AS campaign,
           CASE WHEN min(funnel) = max(funnel) THEN min(funnel) ELSE 'mixed' END AS funnel,
           min(first_spend_day) AS first_spend_day,
           sum(spend) AS spend, sum(recent_spend) AS recent_spend,
           sum(conversations) AS conversations, sum(leads) AS leads, sum(booked) AS booked,
           sum(attended) AS attended, sum(sales) AS sales
    FROM ads WHERE spend > 0 GROUP BY tenant, creative_key
), r AS (
    SELECT *, CAST(coalesce(DATE '{as_of}' - first_spend_day, 0) AS INTEGER) AS age_days,
           CASE WHEN funnel = 'message' THEN (CASE WHEN conversations > 0 THEN (2 * 1000 * leads + conversations) // (2 * conversations) END) / 10.0 END AS coverage,
           CASE WHEN spend > 0 AND leads > 0 THEN (CASE WHEN leads > 0 THEN (2 * 10 * spend + leads) // (2 * leads) END) / 10.0 END AS cpl,
           CASE WHEN spend > 0 AND attended > 0 THEN (CASE WHEN attended > 0 THEN (2 * 1 * spend + attended) // (2 * attended) END) END AS cost
    FROM g WHERE spend >= 100 OR leads > 0
), v AS (SELECT *, CASE WHEN age_days < 21 AND leads < 150 THEN 'learning|do_not_judge'
                WHEN coverage IS NOT NULL AND coverage < 40 AND conversations >= 50 THEN 'tracking|fix_tracking'
                WHEN cost < 700 THEN 'green|scale_up'
                WHEN cost <= 1500 THEN 'yellow|keep'
                WHEN cost IS NOT NULL THEN 'red|cut_half'
                WHEN spend > 1500 AND attended = 0 THEN 'red|pause'
                WHEN spend > 0 THEN 'yellow|sample_too_small'
                ELSE 'learning|wait' END AS vv FROM r)
SELECT tenant, creative_key, instances, account_id, ad_name, campaign, funnel,
       CAST(spend AS BIGINT) AS spend, CAST(recent_spend AS BIGINT) AS recent_spend,
       CAST(conversations AS BIGINT) AS conversations, CAST(leads AS BIGINT) AS leads,
       CAST(booked AS BIGINT) AS booked, CAST(attended AS BIGINT) AS attended,
       CAST(sales AS BIGINT) AS sales, coverage, cpl, cost, age_days,
       split_part(vv, '|', 1) AS colour, split_part(vv, '|', 2) AS action
FROM v
