-- Coverage headline per tenant from the daily and monthly coverage rows.
WITH d AS ({coverage_daily}), m AS ({coverage_monthly}),
r AS (SELECT *, row_number() OVER (PARTITION BY tenant ORDER BY day DESC) AS rn FROM d),
ds AS (
    SELECT tenant,
           coalesce(sum(leads) FILTER (WHERE rn BETWEEN 2 AND 8), 0) AS recent_leads,
           coalesce(sum(tracked) FILTER (WHERE rn BETWEEN 2 AND 8), 0) AS recent_tracked,
           sum(leads) AS window_leads, sum(tracked) AS window_tracked
    FROM r GROUP BY tenant
), ms AS (
    SELECT tenant, max(month) AS latest_month, arg_max(pct, month) AS month_pct,
           sum(leads) AS year_leads, sum(tracked) AS year_tracked
    FROM m GROUP BY tenant
), j AS (
    SELECT coalesce(ds.tenant, ms.tenant) AS tenant,
           coalesce(recent_leads, 0) AS recent_leads, coalesce(recent_tracked, 0) AS recent_tracked,
           coalesce(window_leads, 0) AS window_leads, coalesce(window_tracked, 0) AS window_tracked,
           latest_month, month_pct,
           coalesce(year_leads, 0) AS year_leads, coalesce(year_tracked, 0) AS year_tracked
    FROM ds FULL JOIN ms ON ds.tenant = ms.tenant
)
SELECT tenant, recent_leads, recent_tracked,
       coalesce((CASE WHEN recent_leads > 0 THEN (2 * 1000 * recent_tracked + recent_leads) // (2 * recent_leads) END) / 10.0, 0.0) AS recent_pct,
       CASE WHEN recent_leads > 0 AND 100 * recent_tracked >= 75 * recent_leads THEN 'green'
            WHEN recent_leads > 0 AND 100 * recent_tracked >= 60 * recent_leads THEN 'yellow'
            ELSE 'red' END AS recent_band,
       window_leads, window_tracked,
       coalesce((CASE WHEN window_leads > 0 THEN (2 * 1000 * window_tracked + window_leads) // (2 * window_leads) END) / 10.0, 0.0) AS window_pct,
       latest_month, coalesce(month_pct, 0) AS month_pct, year_leads,
       coalesce((CASE WHEN year_leads > 0 THEN (2 * 1000 * year_tracked + year_leads) // (2 * year_leads) END) / 10.0, 0.0) AS year_pct
FROM j
