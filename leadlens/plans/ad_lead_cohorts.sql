-- Leads per ad and creation day with their later bookings, attendances and sales.
WITH d AS (
    SELECT DISTINCT * FROM deals
    WHERE facebook_source_id IS NOT NULL
      AND CAST(created_at AS DATE) BETWEEN DATE '{as_of}' - INTERVAL 130 DAY AND DATE '{as_of}'
)
SELECT tenant, facebook_source_id AS source_id, CAST(created_at AS DATE) AS day,
       count(*) AS leads,
       count(*) FILTER (WHERE customer_appointment_date IS NOT NULL) AS booked,
       count(*) FILTER (WHERE customer_appointment_status_id = 5) AS attended,
       count(*) FILTER (WHERE converted_at IS NOT NULL) AS sales
FROM d GROUP BY 1, 2, 3
