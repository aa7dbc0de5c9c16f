-- Column profile of the deals table: rows, NULLs, blanks, distinct values, repeated rows.
WITH t AS (SELECT * FROM deals),
rep AS (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM t)) AS r FROM t),
u AS (
    UNPIVOT (SELECT CAST(deal_id AS VARCHAR) AS deal_id, tenant,
                    CAST(customer_id AS VARCHAR) AS customer_id, employee_name,
                    CAST(created_at AS VARCHAR) AS created_at,
                    CAST(converted_at AS VARCHAR) AS converted_at,
                    CAST(customer_appointment_date AS VARCHAR) AS customer_appointment_date,
                    CAST(customer_appointment_status_id AS VARCHAR) AS customer_appointment_status_id,
                    CAST(total_price AS VARCHAR) AS total_price, facebook_source_id,
                    facebook_wacl_id, deal_origin_name, CAST(updated_at AS VARCHAR) AS updated_at,
                    row_number() OVER () AS rid
             FROM t)
    ON COLUMNS(* EXCLUDE (rid)) INTO NAME column_name VALUE v
)
SELECT 'deals' AS table_name, c.column_name,
       (SELECT count(*) FROM t) AS row_count,
       (SELECT count(*) FROM t) - count(u.v) AS null_count,
       count(*) FILTER (WHERE c.is_text AND regexp_replace(u.v, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g') = '')
           AS blank_count,
       count(DISTINCT u.v) AS distinct_count, (SELECT r FROM rep) AS repeated_rows
FROM (VALUES ('deal_id', false), ('tenant', true), ('customer_id', false),
             ('employee_name', true), ('created_at', false), ('converted_at', false),
             ('customer_appointment_date', false), ('customer_appointment_status_id', false),
             ('total_price', false), ('facebook_source_id', true), ('facebook_wacl_id', true),
             ('deal_origin_name', true), ('updated_at', false)) AS c(column_name, is_text)
LEFT JOIN u ON u.column_name = c.column_name
GROUP BY c.column_name
