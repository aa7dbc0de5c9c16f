-- Customers whose latest missed evaluation of the last 30 days nothing has followed.
WITH a AS (
    SELECT p.*, e.day, e.product, e.is_evaluation AND e.no_show AS missed
    FROM appointments p JOIN ({evaluation_appointments}) e USING (appointment_id)
), m AS (
    SELECT *, row_number() OVER (PARTITION BY tenant, customer_id ORDER BY start_date DESC, appointment_id DESC) AS n
    FROM a WHERE missed AND day BETWEEN DATE '{as_of}' - 30 AND DATE '{as_of}' - 1
)
SELECT tenant, customer_id, appointment_id, day AS missed_day, product,
       regexp_replace(employee_name, '^[\s\x{{0B}}\x{{85}}\p{{Z}}]+|[\s\x{{0B}}\x{{85}}\p{{Z}}]+$', '', 'g') AS evaluator,
       (SELECT count(*) FROM a WHERE a.missed AND a.tenant = m.tenant AND a.customer_id = m.customer_id
                                 AND a.day <= m.day) AS missed,
       CAST(DATE '{as_of}' - day AS INTEGER) AS days_since
FROM m
WHERE n = 1
  AND NOT EXISTS (SELECT 1 FROM appointments p WHERE p.tenant = m.tenant AND p.customer_id = m.customer_id
                                                 AND p.start_date > m.start_date)
  AND NOT EXISTS (SELECT 1 FROM ({valid_orders}) o WHERE o.tenant = m.tenant AND o.customer_id = m.customer_id
                                                     AND o.day >= m.day)
