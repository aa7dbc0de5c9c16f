-- Daily revenue per tenant with one whole-unit column per product.
WITH f AS ({daily_funnel}),
r AS (SELECT * FROM f WHERE day BETWEEN DATE '{start}' AND DATE '{end}')
SELECT tenant, day,
       CAST(round(CAST(coalesce(sum(revenue) FILTER (WHERE product = 'Lentes'), 0) AS DECIMAL(28, 2)), 0) AS BIGINT) AS lentes,
       CAST(round(CAST(coalesce(sum(revenue) FILTER (WHERE product = 'Protocolo'), 0) AS DECIMAL(28, 2)), 0) AS BIGINT) AS protocolo,
       CAST(round(CAST(coalesce(sum(revenue) FILTER (WHERE product = 'HOF'), 0) AS DECIMAL(28, 2)), 0) AS BIGINT) AS hof,
       CAST(round(CAST(coalesce(sum(revenue) FILTER (WHERE product = 'Implante'), 0) AS DECIMAL(28, 2)), 0) AS BIGINT) AS implante,
       CAST(round(CAST(coalesce(sum(revenue) FILTER (WHERE product = 'Outros'), 0) AS DECIMAL(28, 2)), 0) AS BIGINT) AS outros
FROM r GROUP BY tenant, day
