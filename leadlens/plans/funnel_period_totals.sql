-- Funnel totals per tenant for every named calendar period around the as-of date.
WITH p AS (
    SELECT * FROM (VALUES
        ('today', DATE '{as_of}', DATE '{as_of}'),
        ('yesterday', CAST(DATE '{as_of}' - to_days(1) AS DATE), CAST(DATE '{as_of}' - to_days(1) AS DATE)),
        ('this_week', CAST(DATE '{as_of}' - to_days(CAST(dayofweek(DATE '{as_of}') AS INTEGER)) AS DATE), DATE '{as_of}'),
        ('last_week', CAST(DATE '{as_of}' - to_days(CAST(dayofweek(DATE '{as_of}') AS INTEGER) + 7) AS DATE),
                      CAST(DATE '{as_of}' - to_days(CAST(dayofweek(DATE '{as_of}') AS INTEGER) + 1) AS DATE)),
        ('last_7', CAST(DATE '{as_of}' - to_days(6) AS DATE), DATE '{as_of}'),
        ('last_14', CAST(DATE '{as_of}' - to_days(13) AS DATE), DATE '{as_of}'),
        ('last_28', CAST(DATE '{as_of}' - to_days(27) AS DATE), DATE '{as_of}'),
        ('last_90', CAST(DATE '{as_of}' - to_days(89) AS DATE), DATE '{as_of}'),
        ('this_month', CAST(date_trunc('month', DATE '{as_of}') AS DATE), DATE '{as_of}'),
        ('last_month', CAST(date_trunc('month', DATE '{as_of}') - to_months(1) AS DATE),
                       CAST(date_trunc('month', DATE '{as_of}') - to_days(1) AS DATE)),
        ('this_year', CAST(date_trunc('year', DATE '{as_of}') AS DATE), DATE '{as_of}')
    ) v(period, period_start, period_end)
), f AS ({daily_funnel}),
t AS (
    SELECT DISTINCT f.tenant FROM f JOIN p ON f.day BETWEEN p.period_start AND p.period_end
    WHERE p.period IN ('this_year', 'last_month')
), s AS (
    SELECT f.tenant, p.period, sum(f.evaluations) AS evaluations, sum(f.attended) AS attended,
           sum(f.no_shows) AS no_shows, sum(f.closings) AS closings, sum(f.revenue) AS revenue
    FROM f JOIN p ON f.day BETWEEN p.period_start AND p.period_end GROUP BY 1, 2
)
SELECT t.tenant, p.period, p.period_start, p.period_end,
       CAST(coalesce(s.evaluations, 0) AS BIGINT) AS evaluations,
       CAST(coalesce(s.attended, 0) AS BIGINT) AS attended,
       CAST(coalesce(s.no_shows, 0) AS BIGINT) AS no_shows,
       CAST(coalesce(s.closings, 0) AS BIGINT) AS closings,
       coalesce(s.revenue, 0.0) AS revenue
FROM t CROSS JOIN p LEFT JOIN s ON s.tenant = t.tenant AND s.period = p.period
