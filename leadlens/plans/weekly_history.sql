-- Weekly verdict lists of calibrated accounts for the as-of dates D, D-7, ... ({weeks} of them).
WITH dates AS (
    SELECT CAST(DATE '{as_of}' - to_days(CAST(7 * range AS INTEGER)) AS DATE) AS a
    FROM range(0, {weeks})
), meta AS (
    SELECT tenant, source_id, min(account_id) AS account_id, max(ad_name) AS ad_name,
           max(ad_campaign_name) AS campaign,
           min(date) FILTER (WHERE total_spent > 0) AS first_spend_day
    FROM ad_spend GROUP BY tenant, source_id
), ads AS (
    SELECT * FROM meta
    WHERE account_id IN (SELECT account_id FROM ad_accounts WHERE is_calibrated IS TRUE)
), media AS (
    SELECT tenant, source_id, date AS day,
           CAST(round(sum(coalesce(total_spent, 0)), 0) AS BIGINT) AS spend,
           CAST(sum(coalesce(started_messages, 0)) AS BIGINT) AS conversations
    FROM (SELECT DISTINCT * FROM ad_spend WHERE date BETWEEN (DATE '{as_of}' - to_days(CAST(7 * ({weeks} - 1) + 130 AS INTEGER))) AND DATE '{as_of}')
    GROUP BY 1, 2, 3
), coh AS (
    SELECT tenant, facebook_source_id AS source_id, CAST(created_at AS DATE) AS day,
           count(*) AS leads,
           count(*) FILTER (WHERE customer_appointment_date IS NOT NULL) AS booked,
           count(*) FILTER (WHERE customer_appointment_status_id = 5) AS attended,
           count(*) FILTER (WHERE converted_at IS NOT NULL) AS sales
    FROM (SELECT DISTINCT * FROM deals
          WHERE facebook_source_id IS NOT NULL
            AND CAST(created_at AS DATE) BETWEEN (DATE '{as_of}' - to_days(CAST(7 * ({weeks} - 1) + 130 AS INTEGER))) AND DATE '{as_of}')
    GROUP BY 1, 2, 3
), keys AS (
    SELECT tenant, source_id, day FROM media UNION SELECT tenant, source_id, day FROM coh
), rows AS (
    SELECT k.tenant, k.source_id, a.account_id, a.ad_name, a.campaign, a.first_spend_day, k.day,
           coalesce(m.spend, 0) AS spend, coalesce(m.conversations, 0) AS conversations,
           coalesce(c.leads, 0) AS leads, coalesce(c.booked, 0) AS booked,
           coalesce(c.attended, 0) AS attended, coalesce(c.sales, 0) AS sales
    FROM keys k
    JOIN ads a ON a.tenant = k.tenant AND a.source_id = k.source_id
    LEFT JOIN media m ON m.tenant = k.tenant AND m.source_id = k.source_id AND m.day = k.day
    LEFT JOIN coh c ON c.tenant = k.tenant AND c.source_id = k.source_id AND c.day = k.day
), pa AS (
    SELECT dates.a, rows.* FROM rows
    JOIN dates ON rows.day BETWEEN CAST(dates.a - to_days(130) AS DATE) AND dates.a
), kept AS (
    SELECT a, tenant, source_id FROM pa GROUP BY 1, 2, 3 HAVING bool_or(spend > 0 OR leads > 0)
), sums AS (
    SELECT a, tenant, source_id, account_id, ad_name, campaign, first_spend_day,
           coalesce(sum(spend) FILTER (WHERE day BETWEEN a - 21 AND a - 8), 0) AS spend,
           coalesce(sum(spend) FILTER (WHERE day BETWEEN a - 7 AND a), 0) AS recent_spend,
           coalesce(sum(conversations) FILTER (WHERE day BETWEEN a - 21 AND a - 8), 0) AS conversations,
           coalesce(sum(leads) FILTER (WHERE day BETWEEN a - 21 AND a - 8), 0) AS leads,
           coalesce(sum(booked) FILTER (WHERE day BETWEEN a - 21 AND a - 8), 0) AS booked,
           coalesce(sum(attended) FILTER (WHERE day BETWEEN a - 21 AND a - 8), 0) AS attended,
           coalesce(sum(sales) FILTER (WHERE day BETWEEN a - 21 AND a - 8), 0) AS sales
    FROM pa WHERE (a, tenant, source_id) IN (SELECT a, tenant, source_id FROM kept)
    GROUP BY 1, 2, 3, 4, 5, 6, 7
), r AS (
    SELECT *, CAST(coalesce(a - first_spend_day, 0) AS INTEGER) AS age_days,
           (CASE WHEN leads > 0 THEN (CASE WHEN 2 * ((1000 * booked) % leads) > leads THEN (1000 * booked) // leads + 1 WHEN 2 * ((1000 * booked) % leads) = leads THEN (1000 * booked) // leads + ((1000 * booked) // leads) % 2 ELSE (1000 * booked) // leads END) END) / 10.0 AS booked_pct,
           (CASE WHEN booked > 0 THEN (CASE WHEN 2 * ((1000 * attended) % booked) > booked THEN (1000 * attended) // booked + 1 WHEN 2 * ((1000 * attended) % booked) = booked THEN (1000 * attended) // booked + ((1000 * attended) // booked) % 2 ELSE (1000 * attended) // booked END) END) / 10.0 AS attended_pct,
           (CASE WHEN conversations > 0 THEN (CASE WHEN 2 * ((1000 * leads) % conversations) > conversations THEN (1000 * leads) // conversations + 1 WHEN 2 * ((1000 * leads) % conversations) = conversations THEN (1000 * leads) // conversations + ((1000 * leads) // conversations) % 2 ELSE (1000 * leads) // conversations END) END) / 10.0 AS coverage,
           CASE WHEN spend > 0 AND leads > 0 THEN (CASE WHEN leads > 0 THEN (CASE WHEN 2 * ((10 * spend) % leads) > leads THEN (10 * spend) // leads + 1 WHEN 2 * ((10 * spend) % leads) = leads THEN (10 * spend) // leads + ((10 * spend) // leads) % 2 ELSE (10 * spend) // leads END) END) / 10.0 END AS cpl,
           CASE WHEN spend > 0 AND attended > 0 THEN (CASE WHEN attended > 0 THEN (CASE WHEN 2 * ((1 * spend) % attended) > attended THEN (1 * spend) // attended + 1 WHEN 2 * ((1 * spend) % attended) = attended THEN (1 * spend) // attended + ((1 * spend) // attended) % 2 ELSE (1 * spend) // attended END) END) END AS cost
    FROM sums WHERE recent_spend > 50 OR spend > 300
), v AS (SELECT *, CASE WHEN age_days < 21 AND leads < 150 THEN 'learning|do_not_judge'
                WHEN coverage IS NOT NULL AND coverage < 40 AND conversations >= 50 THEN 'tracking|fix_tracking'
                WHEN cost < 700 THEN 'green|scale_up'
                WHEN cost <= 1500 THEN 'yellow|keep'
                WHEN cost IS NOT NULL THEN 'red|cut_half'
                WHEN spend > 1500 AND attended = 0 THEN 'red|pause'
                WHEN spend > 0 THEN 'yellow|sample_too_small'
                ELSE 'learning|wait' END AS vv FROM r)
SELECT a AS as_of, tenant, account_id, source_id, ad_name, campaign,
       CAST(spend AS BIGINT) AS spend, CAST(recent_spend AS BIGINT) AS recent_spend,
       CAST(leads AS BIGINT) AS leads, booked_pct, attended_pct,
       CAST(attended AS BIGINT) AS attended, CAST(sales AS BIGINT) AS sales, cost, cpl, coverage,
       age_days, split_part(vv, '|', 1) AS colour, split_part(vv, '|', 2) AS action
FROM v
