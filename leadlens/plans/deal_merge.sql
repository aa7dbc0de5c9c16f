-- Deals after the change feed: the latest version wins and deletes remove the deal.
WITH v AS (
    SELECT deal_id, 'S' AS op, NULL::BIGINT AS change_id, updated_at AS t, 0 AS r,
           tenant, customer_id, employee_name, created_at, converted_at,
           customer_appointment_date, customer_appointment_status_id, total_price,
           facebook_source_id, facebook_wacl_id, deal_origin_name
    FROM (SELECT DISTINCT * FROM deals)
    UNION ALL
    SELECT deal_id, op, change_id, changed_at, 1,
           tenant, customer_id, employee_name, created_at, converted_at,
           customer_appointment_date, customer_appointment_status_id, total_price,
           facebook_source_id, facebook_wacl_id, deal_origin_name
    FROM (SELECT DISTINCT * FROM deal_updates)
), w AS (
    SELECT *, row_number() OVER (PARTITION BY deal_id
                                 ORDER BY t DESC, r DESC, coalesce(change_id, -1) DESC) AS n
    FROM v
)
SELECT deal_id, tenant, customer_id, employee_name, created_at, converted_at,
       customer_appointment_date, customer_appointment_status_id, total_price,
       facebook_source_id, facebook_wacl_id, deal_origin_name, t AS updated_at
FROM w WHERE n = 1 AND op <> 'D'
