WITH spellings(column_name, spelling, row_count) AS (
  SELECT 'category', category, count(*) FROM {{stage_products}} GROUP BY category
  UNION ALL SELECT 'city', city, count(*) FROM {{stage_users}} GROUP BY city)
SELECT *, first_value(spelling) OVER word AS usual_spelling,
       first_value(row_count) OVER word AS usual_row_count
FROM spellings
WINDOW word AS (
  PARTITION BY column_name, lower(nfc_normalize(trim(spelling))) ORDER BY row_count DESC, spelling)
QUALIFY spelling <> usual_spelling
