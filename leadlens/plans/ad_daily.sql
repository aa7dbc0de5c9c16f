-- The ad dataset: six daily measures per active ad of a known account.
WITH meta AS (
    SELECT tenant, source_id, min(account_id) AS account_id, max(ad_name) AS ad_name,
           max(ad_campaign_name) AS campaign,
           min(date) FILTER (WHERE total_spent > 0) AS first_spend_day,
           max(date) FILTER (WHERE total_spent > 0) AS last_spend_day
    FROM ad_spend GROUP BY tenant, source_id
), ads AS (
    SELECT * FROM meta WHERE account_id IN (SELECT account_id FROM ad_accounts )
), media AS (
    SELECT tenant, source_id, date AS day,
           CAST(round(sum(coalesce(total_spent, 0)), 0) AS BIGINT) AS spend,
           CAST(sum(coalesce(started_messages, 0)) AS BIGINT) AS conversations
    FROM (SELECT DISTINCT * FROM ad_spend
          WHERE date BETWEEN DATE '{as_of}' - INTERVAL 130 DAY AND DATE '{as_of}')
    GROUP BY 1, 2, 3
), coh AS (
    SELECT tenant, facebook_source_id AS source_id, CAST(created_at AS DATE) AS day,
           count(*) AS leads,
           count(*) FILTER (WHERE customer_appointment_date IS NOT NULL) AS booked,
           count(*) FILTER (WHERE customer_appointment_status_id = 5) AS attended,
           count(*) FILTER (WHERE converted_at IS NOT NULL) AS sales
    FROM (SELECT DISTINCT * FROM deals
          WHERE facebook_source_id IS NOT NULL
            AND CAST(created_at AS DATE) BETWEEN DATE '{as_of}' - INTERVAL 130 DAY
                                             AND DATE '{as_of}')
    GROUP BY 1, 2, 3
), keys AS (
    SELECT tenant, source_id, day FROM media UNION SELECT tenant, source_id, day FROM coh
), rows AS (
    SELECT k.tenant, k.source_id, a.account_id, a.ad_name, a.campaign,
           CASE WHEN a.ad_name IS NULL OR a.ad_name = '' THEN '(sem nome)'
                WHEN regexp_matches(a.ad_name, '\[\p{{Nd}}{{2,3}}\]')
                     THEN regexp_extract(a.ad_name, '(\[\p{{Nd}}{{2,3}}\])', 1)
                ELSE coalesce(nullif(substr(regexp_replace(regexp_replace(regexp_replace(
                       a.ad_name, '(?i)\.(mp4|mov|jpg|png|jpeg)', '', 'g'),
                       '(?is)[\s\p{{Z}}]*C[oó]pia.*$', ''),
                       '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g'), 1, 40), ''), '(sem nome)') END AS creative_key,
           a.first_spend_day, a.last_spend_day, k.day,
           CAST(k.day - (DATE '{as_of}' - INTERVAL 130 DAY)::DATE AS INTEGER) AS day_offset,
           coalesce(m.spend, 0) AS spend, coalesce(m.conversations, 0) AS conversations,
           coalesce(c.leads, 0) AS leads, coalesce(c.booked, 0) AS booked,
           coalesce(c.attended, 0) AS attended, coalesce(c.sales, 0) AS sales
    FROM keys k
    JOIN ads a ON a.tenant = k.tenant AND a.source_id = k.source_id
    LEFT JOIN media m ON m.tenant = k.tenant AND m.source_id = k.source_id AND m.day = k.day
    LEFT JOIN coh c ON c.tenant = k.tenant AND c.source_id = k.source_id AND c.day = k.day
), daily AS (
    SELECT * FROM rows
    WHERE (tenant, source_id) IN (SELECT tenant, source_id FROM rows GROUP BY 1, 2
                                  HAVING bool_or(spend > 0 OR leads > 0))
)
SELECT * FROM daily
