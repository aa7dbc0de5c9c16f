-- Base creative of every distinct ad name.
SELECT a.ad_name, CASE WHEN a.ad_name IS NULL OR a.ad_name = '' THEN '(sem nome)'
                WHEN regexp_matches(a.ad_name, '\[\p{{Nd}}{{2,3}}\]')
                     THEN regexp_extract(a.ad_name, '(\[\p{{Nd}}{{2,3}}\])', 1)
                ELSE coalesce(nullif(substr(regexp_replace(regexp_replace(regexp_replace(
                       a.ad_name, '(?i)\.(mp4|mov|jpg|png|jpeg)', '', 'g'),
                       '(?is)[\s\p{{Z}}]*C[oó]pia.*$', ''),
                       '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g'), 1, 40), ''), '(sem nome)') END AS creative_key
FROM (SELECT DISTINCT ad_name FROM ad_spend) a
