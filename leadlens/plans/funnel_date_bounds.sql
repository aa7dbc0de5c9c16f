-- First and last funnel day per tenant and the requested range clamped to them.
WITH f AS ({daily_funnel})
SELECT tenant, min(day) AS first_day, max(day) AS last_day,
       count(DISTINCT day) AS days_with_data,
       greatest(DATE '{start}', min(day)) AS clamped_start,
       least(DATE '{end}', max(day)) AS clamped_end
FROM f GROUP BY tenant
