-- Scorecard totals and verdict counts per tenant for every preset range.
WITH a AS ({ad_daily}),
p AS (
    SELECT * FROM (VALUES
        ('matured', CAST(DATE '{as_of}' - to_days(21) AS DATE), CAST(DATE '{as_of}' - to_days(8) AS DATE)),
        ('today', DATE '{as_of}', DATE '{as_of}'),
        ('yesterday', CAST(DATE '{as_of}' - to_days(1) AS DATE), CAST(DATE '{as_of}' - to_days(1) AS DATE)),
        ('last_7', CAST(DATE '{as_of}' - to_days(7) AS DATE), DATE '{as_of}'),
        ('last_14', CAST(DATE '{as_of}' - to_days(14) AS DATE), DATE '{as_of}'),
        ('last_30', CAST(DATE '{as_of}' - to_days(30) AS DATE), DATE '{as_of}'),
        ('last_90', CAST(DATE '{as_of}' - to_days(90) AS DATE), DATE '{as_of}'),
        ('this_month', CAST(date_trunc('month', DATE '{as_of}') AS DATE), DATE '{as_of}'),
        ('last_month', CAST(date_trunc('month', DATE '{as_of}') - to_months(1) AS DATE),
                       CAST(date_trunc('month', DATE '{as_of}') - to_days(1) AS DATE)),
        ('max', CAST(DATE '{as_of}' - to_days(130) AS DATE), DATE '{as_of}')
    ) v(preset, range_start, range_end)
), ads AS (
    SELECT p.preset, p.range_start, p.range_end, a.tenant, a.source_id, a.campaign,
           a.first_spend_day,
           coalesce(sum(a.spend) FILTER (WHERE a.day BETWEEN p.range_start AND p.range_end), 0) AS spend,
           coalesce(sum(a.conversations) FILTER (WHERE a.day BETWEEN p.range_start AND p.range_end), 0) AS conversations,
           coalesce(sum(a.leads) FILTER (WHERE a.day BETWEEN p.range_start AND p.range_end), 0) AS leads,
           coalesce(sum(a.booked) FILTER (WHERE a.day BETWEEN p.range_start AND p.range_end), 0) AS booked,
           coalesce(sum(a.attended) FILTER (WHERE a.day BETWEEN p.range_start AND p.range_end), 0) AS attended,
           coalesce(sum(a.sales) FILTER (WHERE a.day BETWEEN p.range_start AND p.range_end), 0) AS sales
    FROM a CROSS JOIN p GROUP BY 1, 2, 3, 4, 5, 6, 7
), k AS (
    SELECT *, CASE WHEN upper(coalesce(campaign, '')) LIKE '%CADASTRO%' OR upper(coalesce(campaign, '')) LIKE '%TYPEBO%' THEN 'form' WHEN upper(coalesce(campaign, '')) LIKE '%[MSG%' OR upper(coalesce(campaign, '')) LIKE '%MSG]%' OR upper(coalesce(campaign, '')) LIKE '%WHAT%' OR upper(coalesce(campaign, '')) LIKE '%DIRECT%' THEN 'message' ELSE 'other' END AS funnel FROM ads WHERE spend > 0 AND (spend >= 100 OR leads > 0)
), r AS (
    SELECT *, CAST(coalesce(DATE '{as_of}' - first_spend_day, 0) AS INTEGER) AS age_days,
           CASE WHEN funnel = 'message' THEN (CASE WHEN conversations > 0 THEN (2 * 1000 * leads + conversations) // (2 * conversations) END) / 10.0 END AS coverage,
           CASE WHEN spend > 0 AND attended > 0 THEN (CASE WHEN attended > 0 THEN (2 * 1 * spend + attended) // (2 * attended) END) END AS cost
    FROM k
), v AS (SELECT *, CASE WHEN age_days < 21 AND leads < 150 THEN 'learning'
                WHEN coverage IS NOT NULL AND coverage < 40 AND conversations >= 50 THEN 'tracking'
                WHEN cost < 700 THEN 'green'
                WHEN cost <= 1500 THEN 'yellow'
                WHEN cost IS NOT NULL THEN 'red'
                WHEN spend > 1500 AND attended = 0 THEN 'red'
                WHEN spend > 0 THEN 'yellow'
                ELSE 'learning' END AS colour FROM r)
SELECT tenant, preset, range_start, range_end, count(*) AS ads,
       CAST(sum(spend) AS BIGINT) AS spend, CAST(sum(leads) AS BIGINT) AS leads,
       CAST(sum(attended) AS BIGINT) AS attended, CAST(sum(sales) AS BIGINT) AS sales,
       count(*) FILTER (WHERE colour = 'green') AS green,
       count(*) FILTER (WHERE colour = 'yellow') AS yellow,
       count(*) FILTER (WHERE colour = 'red') AS red,
       count(*) FILTER (WHERE colour = 'tracking') AS tracking,
       count(*) FILTER (WHERE colour = 'learning') AS learning
FROM v GROUP BY tenant, preset, range_start, range_end
