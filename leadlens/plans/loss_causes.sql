-- Untracked leads of the last 30 days by cause, with the share of each cause.
WITH d AS (
    SELECT DISTINCT deal_id, tenant, deal_origin_name
    FROM deals
    WHERE CAST(created_at AS DATE) BETWEEN DATE '{as_of}' - INTERVAL 30 DAY AND DATE '{as_of}'
      AND facebook_source_id IS NULL AND facebook_wacl_id IS NULL
), c AS (
    SELECT tenant,
           CASE WHEN deal_origin_name IS NULL THEN 'no_crm_origin'
                WHEN deal_origin_name IN ('Instagram Orgânico', 'Whatsapp Orgânico',
                     'Facebook Orgânico', 'Indicação', 'Outros', 'Google Tráfego Pago')
                     THEN 'organic'
                WHEN deal_origin_name = 'Facebook Tráfego Pago' THEN 'form_parameter_lost'
                WHEN deal_origin_name = 'Whatsapp Tráfego Pago' THEN 'whatsapp_click_not_forwarded'
                ELSE 'no_integration' END AS cause
    FROM d
), g AS (
    SELECT tenant, cause, count(*) AS leads FROM c GROUP BY tenant, cause
), t AS (
    SELECT tenant, sum(leads) AS total FROM g GROUP BY tenant
)
SELECT g.tenant, g.cause, g.leads,
       ((2000 * g.leads + t.total) // (2 * t.total)) / 10.0 AS share_pct
FROM g JOIN t USING (tenant)
