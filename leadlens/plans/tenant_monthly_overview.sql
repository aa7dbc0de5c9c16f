-- One monthly line per tenant over leads, evaluations, revenue and spend.
WITH d AS (
    SELECT tenant, date_trunc('month', created_at)::DATE AS month, count(*) AS leads,
           count(*) FILTER (WHERE facebook_source_id IS NOT NULL OR facebook_wacl_id IS NOT NULL) AS tracked,
           count(*) FILTER (WHERE customer_appointment_date IS NOT NULL) AS booked,
           count(*) FILTER (WHERE customer_appointment_status_id = 5) AS attended,
           count(*) FILTER (WHERE converted_at IS NOT NULL) AS converted
    FROM (SELECT DISTINCT * FROM deals
          WHERE CAST(created_at AS DATE) BETWEEN date_trunc('month', DATE '{start}') AND DATE '{as_of}')
    GROUP BY 1, 2
), e AS (
    SELECT tenant, date_trunc('month', start_date)::DATE AS month, count(*) AS evaluations,
           count(*) FILTER (WHERE status_id = 5) AS evaluations_attended
    FROM appointments
    WHERE service_budget IS TRUE
      AND regexp_matches(lower(service_name), '(?s)avali.*(lentes|protocolo|harmoniz|implant)')
      AND CAST(start_date AS DATE) BETWEEN date_trunc('month', DATE '{start}') AND DATE '{as_of}'
    GROUP BY 1, 2
), o AS (
    SELECT tenant, date_trunc('month', created_at)::DATE AS month, sum(total_price) AS revenue
    FROM crm_orders
    WHERE status IS NOT NULL AND status NOT IN ('CANCELED', 'ABANDONMENT') AND total_price > 0
      AND CAST(created_at AS DATE) BETWEEN date_trunc('month', DATE '{start}') AND DATE '{as_of}'
    GROUP BY 1, 2
), s AS (
    SELECT tenant, date_trunc('month', date)::DATE AS month, sum(coalesce(total_spent, 0)) AS spend
    FROM (SELECT DISTINCT * FROM ad_spend
          WHERE date BETWEEN date_trunc('month', DATE '{start}') AND DATE '{as_of}')
    GROUP BY 1, 2
), k AS (
    SELECT tenant, month FROM d UNION SELECT tenant, month FROM e
    UNION SELECT tenant, month FROM o UNION SELECT tenant, month FROM s
), j AS (
    SELECT k.tenant, k.month, coalesce(d.leads, 0) AS leads, coalesce(d.tracked, 0) AS tracked,
           coalesce(d.booked, 0) AS booked, coalesce(d.attended, 0) AS attended,
           coalesce(d.converted, 0) AS converted, coalesce(e.evaluations, 0) AS evaluations,
           coalesce(e.evaluations_attended, 0) AS evaluations_attended,
           CAST(coalesce(o.revenue, 0) AS DOUBLE) AS revenue,
           CAST(coalesce(s.spend, 0) AS DOUBLE) AS spend
    FROM k
    LEFT JOIN d ON d.tenant = k.tenant AND d.month = k.month
    LEFT JOIN e ON e.tenant = k.tenant AND e.month = k.month
    LEFT JOIN o ON o.tenant = k.tenant AND o.month = k.month
    LEFT JOIN s ON s.tenant = k.tenant AND s.month = k.month
)
SELECT *, CASE WHEN attended > 0 THEN spend / attended END AS cost_per_attended
FROM j
WHERE leads <> 0 OR tracked <> 0 OR booked <> 0 OR attended <> 0 OR converted <> 0
   OR evaluations <> 0 OR evaluations_attended <> 0 OR revenue <> 0 OR spend <> 0
