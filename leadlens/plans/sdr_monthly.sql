-- Monthly leads and outcomes per lead qualifier with at least five leads in total.
WITH d AS (
    SELECT DISTINCT * FROM deals
    WHERE CAST(created_at AS DATE) BETWEEN DATE '{team_start}' AND DATE '{as_of}'
      AND employee_name IS NOT NULL AND lower(employee_name) NOT LIKE '%administrador%'
), g AS (
    SELECT tenant, regexp_replace(employee_name, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g') AS name,
           date_trunc('month', created_at)::DATE AS month, count(*) AS leads,
           count(*) FILTER (WHERE customer_appointment_date IS NOT NULL) AS booked,
           count(*) FILTER (WHERE customer_appointment_status_id = 5) AS attended,
           count(*) FILTER (WHERE converted_at IS NOT NULL) AS converted
    FROM d GROUP BY 1, 2, 3
)
SELECT * FROM g
WHERE (tenant, name) IN (SELECT tenant, name FROM g GROUP BY 1, 2 HAVING sum(leads) >= 5)
