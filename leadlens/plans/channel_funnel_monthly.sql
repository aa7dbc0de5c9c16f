-- Lead outcomes and revenue per acquisition channel, tenant and creation month.
WITH d AS (
    SELECT DISTINCT * FROM deals
    WHERE CAST(created_at AS DATE) BETWEEN DATE '{start}' AND DATE '{as_of}'
), c AS (
    SELECT tenant, date_trunc('month', created_at)::DATE AS month,
           CASE WHEN deal_origin_name IS NULL THEN 'unknown'
                WHEN deal_origin_name IN ('Instagram Orgânico', 'Whatsapp Orgânico',
                                          'Facebook Orgânico') THEN 'organic'
                WHEN deal_origin_name = 'Indicação' THEN 'referral'
                WHEN deal_origin_name = 'Google Tráfego Pago' THEN 'paid_google'
                WHEN deal_origin_name = 'Facebook Tráfego Pago' THEN 'paid_facebook'
                WHEN deal_origin_name = 'Whatsapp Tráfego Pago' THEN 'paid_whatsapp'
                ELSE 'other' END AS channel,
           facebook_source_id IS NOT NULL OR facebook_wacl_id IS NOT NULL AS t,
           customer_appointment_date IS NOT NULL AS b,
           coalesce(customer_appointment_status_id = 5, false) AS a,
           converted_at IS NOT NULL AS v,
           CASE WHEN converted_at IS NOT NULL THEN coalesce(total_price, 0) END AS price
    FROM d
), g AS (
    SELECT tenant, month, channel, count(*) AS leads, count(*) FILTER (WHERE t) AS tracked,
           count(*) FILTER (WHERE b) AS booked, count(*) FILTER (WHERE a) AS attended,
           count(*) FILTER (WHERE v) AS converted,
           CAST(coalesce(sum(price), 0) AS DOUBLE) AS revenue
    FROM c GROUP BY 1, 2, 3
)
SELECT tenant, month, channel, leads, tracked, booked, attended, converted, revenue,
       ((2000 * booked + leads) // (2 * leads)) / 10.0 AS booked_pct,
       CASE WHEN booked > 0 THEN ((2000 * attended + booked) // (2 * booked)) / 10.0 END AS attended_pct,
       ((2000 * converted + leads) // (2 * leads)) / 10.0 AS conversion_pct
FROM g
