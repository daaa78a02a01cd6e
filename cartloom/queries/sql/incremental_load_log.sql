WITH records AS {{landed_records}},
offers AS (
  SELECT entity, id, product_id, load_day, max(source_file) AS offered
  FROM (SELECT *, unnest(product_ids) AS product_id FROM records)
  GROUP BY ALL),
outcomes AS (
  SELECT entity, load_day, offered,
         max(offered) OVER (PARTITION BY entity, id, product_id ORDER BY load_day
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held
  FROM offers)
SELECT entity, load_day, records, count(offered) FILTER (held IS NULL) AS inserted,
       count(*) FILTER (offered > held) AS updated, count(*) FILTER (offered <= held) AS ignored
FROM (SELECT entity, load_day, count(*) AS records FROM records GROUP BY ALL)
LEFT JOIN outcomes USING (entity, load_day)
GROUP BY ALL
