WITH records AS {{landed_records}},
winners AS (
  SELECT entity, max(source_file) AS source_file, 1 AS live
  FROM (SELECT *, unnest(product_ids) AS product_id FROM records)
  GROUP BY entity, id, product_id)
SELECT entity, source_file, records, count(live) AS live_keys, count(live) = 0 AS can_archive
FROM (SELECT entity, source_file, count(*) AS records FROM records GROUP BY ALL)
LEFT JOIN winners USING (entity, source_file)
GROUP BY ALL
