-- Attendances and sales of tracked leads with their time in [{start}, {end}].
WITH d AS (
    SELECT DISTINCT deal_id, tenant, customer_appointment_status_id AS status, customer_appointment_date AS visit,
           converted_at, nullif(total_price, 0) AS price,
           CASE WHEN regexp_matches(facebook_source_id, '[^\s\x{{0B}}\x{{85}}\p{{Z}}]') THEN facebook_source_id END AS source_id,
           CASE WHEN regexp_matches(facebook_wacl_id, '[^\s\x{{0B}}\x{{85}}\p{{Z}}]') THEN facebook_wacl_id END AS click_id
    FROM deals
), e AS (
    SELECT deal_id, 'attended' AS event, tenant, visit AS event_time, NULL::DECIMAL(18, 2) AS value,
           source_id, click_id FROM d WHERE status = 5
    UNION ALL
    SELECT deal_id, 'sale', tenant, converted_at, price, source_id, click_id FROM d
)
SELECT * FROM e
WHERE coalesce(source_id, click_id) IS NOT NULL AND CAST(event_time AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'
