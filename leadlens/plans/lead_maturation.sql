-- Bookings and sales of the [as_of - 120, as_of - 31] cohort by lead age 0..30.
WITH d AS (
    SELECT DISTINCT deal_id, tenant, CAST(created_at AS DATE) AS c,
           CAST(customer_appointment_date AS DATE) AS a, CAST(converted_at AS DATE) AS v
    FROM deals
    WHERE CAST(created_at AS DATE) BETWEEN DATE '{as_of}' - INTERVAL 120 DAY
                                       AND DATE '{as_of}' - INTERVAL 31 DAY
), ages AS (SELECT range AS age_days FROM range(0, 31))
SELECT d.tenant, CAST(ages.age_days AS INTEGER) AS age_days, count(*) AS leads,
       count(*) FILTER (WHERE d.a IS NOT NULL AND d.a - d.c <= ages.age_days) AS appointments_by_age,
       count(*) FILTER (WHERE d.v IS NOT NULL AND d.v - d.c <= ages.age_days) AS conversions_by_age,
       appointments_by_age / count(*) AS appointment_share,
       conversions_by_age / count(*) AS conversion_share
FROM d CROSS JOIN ages GROUP BY d.tenant, ages.age_days
