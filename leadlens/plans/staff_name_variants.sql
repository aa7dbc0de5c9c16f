-- Staff whose raw names differ only in surrounding white space.
WITH x AS (
    SELECT tenant, 'sdr' AS role, employee_name AS raw
    FROM (SELECT DISTINCT * FROM deals) WHERE employee_name IS NOT NULL
    UNION ALL
    SELECT tenant, 'evaluator', employee_name FROM appointments WHERE employee_name IS NOT NULL
    UNION ALL
    SELECT tenant, 'seller', seller_name FROM crm_orders WHERE seller_name IS NOT NULL
)
SELECT tenant, role, regexp_replace(raw, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g') AS name,
       count(DISTINCT raw) AS variants, count(*) AS row_count
FROM x GROUP BY 1, 2, 3 HAVING count(DISTINCT raw) >= 2
