-- Matured-window ad cohorts before and after applying the deal change feed.
WITH m AS ({deal_merge}),
b AS (
    SELECT tenant, facebook_source_id AS source_id, count(*) AS leads,
           count(*) FILTER (WHERE customer_appointment_date IS NOT NULL) AS booked,
           count(*) FILTER (WHERE customer_appointment_status_id = 5) AS attended,
           count(*) FILTER (WHERE converted_at IS NOT NULL) AS sales
    FROM (SELECT DISTINCT * FROM deals) x
    WHERE facebook_source_id IS NOT NULL
      AND CAST(created_at AS DATE) BETWEEN DATE '{as_of}' - INTERVAL 21 DAY AND DATE '{as_of}' - INTERVAL 8 DAY
    GROUP BY 1, 2
), a AS (
    SELECT tenant, facebook_source_id AS source_id, count(*) AS leads,
           count(*) FILTER (WHERE customer_appointment_date IS NOT NULL) AS booked,
           count(*) FILTER (WHERE customer_appointment_status_id = 5) AS attended,
           count(*) FILTER (WHERE converted_at IS NOT NULL) AS sales
    FROM m
    WHERE facebook_source_id IS NOT NULL
      AND CAST(created_at AS DATE) BETWEEN DATE '{as_of}' - INTERVAL 21 DAY AND DATE '{as_of}' - INTERVAL 8 DAY
    GROUP BY 1, 2
), j AS (
    SELECT coalesce(b.tenant, a.tenant) AS tenant, coalesce(b.source_id, a.source_id) AS source_id,
           coalesce(b.leads, 0) AS leads_before, coalesce(a.leads, 0) AS leads_after,
           coalesce(b.booked, 0) AS booked_before, coalesce(a.booked, 0) AS booked_after,
           coalesce(b.attended, 0) AS attended_before, coalesce(a.attended, 0) AS attended_after,
           coalesce(b.sales, 0) AS sales_before, coalesce(a.sales, 0) AS sales_after
    FROM b FULL JOIN a ON a.tenant = b.tenant AND a.source_id = b.source_id
)
SELECT * FROM j
WHERE leads_before <> leads_after OR booked_before <> booked_after
   OR attended_before <> attended_after OR sales_before <> sales_after
