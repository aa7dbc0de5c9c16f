-- Version history of every deal with validity intervals.
WITH v AS (
    SELECT deal_id, 'S' AS op, NULL::BIGINT AS change_id, updated_at AS t, 0 AS r, tenant,
           customer_appointment_date, customer_appointment_status_id, converted_at, total_price
    FROM (SELECT DISTINCT * FROM deals)
    UNION ALL
    SELECT deal_id, op, change_id, changed_at, 1, tenant, customer_appointment_date,
           customer_appointment_status_id, converted_at, total_price
    FROM (SELECT DISTINCT * FROM deal_updates)
), n AS (
    SELECT *, row_number() OVER w AS version, lead(t) OVER w AS valid_to
    FROM v WINDOW w AS (PARTITION BY deal_id ORDER BY t, r, coalesce(change_id, -1))
)
SELECT deal_id, CAST(version AS INTEGER) AS version, op, change_id, t AS valid_from, valid_to,
       (valid_to IS NULL AND op <> 'D') AS is_current, tenant, customer_appointment_date,
       customer_appointment_status_id, converted_at, total_price
FROM n
