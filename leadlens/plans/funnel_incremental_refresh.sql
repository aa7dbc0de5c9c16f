-- The daily funnel over merged deals; changed marks rows the funnel of the snapshot lacks.
WITH before AS ({daily_funnel}),
merged AS ({deal_merge}),
after AS (
    WITH deals AS (SELECT * FROM merged)
    SELECT * FROM ({daily_funnel})
)
SELECT a.*, NOT EXISTS (
    SELECT 1 FROM before b
    WHERE b.tenant = a.tenant AND b.day = a.day AND b.product IS NOT DISTINCT FROM a.product
      AND b.evaluations = a.evaluations AND b.attended = a.attended AND b.no_shows = a.no_shows
      AND b.attendance_pct IS NOT DISTINCT FROM a.attendance_pct AND b.closings = a.closings
      AND b.conversion_pct IS NOT DISTINCT FROM a.conversion_pct AND b.revenue = a.revenue) AS changed
FROM after a
