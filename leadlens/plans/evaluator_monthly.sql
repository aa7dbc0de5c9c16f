-- Monthly evaluations, attendances, conversions and revenue per evaluator (five attended).
WITH a AS (
    SELECT a.tenant, regexp_replace(a.employee_name, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g') AS name,
           date_trunc('month', a.start_date)::DATE AS month,
           coalesce(a.status_id = 5, false) AS att,
           o.order_id IS NOT NULL AS matched, o.total_price AS price
    FROM appointments a
    LEFT JOIN crm_orders o
      ON o.order_id = a.order_id AND o.tenant = a.tenant
     AND o.status IS NOT NULL AND o.status NOT IN ('CANCELED', 'ABANDONMENT')
    WHERE a.service_budget IS TRUE AND a.employee_name IS NOT NULL
      AND CAST(a.start_date AS DATE) BETWEEN DATE '{team_start}' AND DATE '{as_of}'
), g AS (
    SELECT tenant, name, month, count(*) AS evaluations,
           count(*) FILTER (WHERE att) AS attended,
           count(*) FILTER (WHERE att AND matched AND price > 0) AS converted,
           CAST(coalesce(sum(coalesce(price, 0)) FILTER (WHERE att AND matched), 0)
                AS DECIMAL(28, 2)) AS revenue
    FROM a GROUP BY 1, 2, 3
)
SELECT * FROM g
WHERE (tenant, name) IN (SELECT tenant, name FROM g GROUP BY 1, 2 HAVING sum(attended) >= 5)
