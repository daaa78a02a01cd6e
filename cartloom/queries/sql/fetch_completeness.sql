WITH attempts AS (
  SELECT endpoint, date_trunc('second', run_started_at) AS run_started_at, page,
         coalesce(http_status BETWEEN 200 AND 399
                  AND CASE WHEN json_valid(body) THEN json_type(body) END = 'ARRAY', false) AS good
  FROM api_responses),
pages AS (
  SELECT endpoint, run_started_at, page, count(*) FILTER (NOT good) AS failures,
         bool_or(good) AS saved
  FROM attempts
  GROUP BY ALL)
SELECT endpoint, run_started_at, count(*) AS pages, sum(failures)::BIGINT AS failed_requests,
       count(*) FILTER (saved AND failures > 0) AS recovered_pages,
       count(*) FILTER (NOT saved) AS lost_pages
FROM pages
GROUP BY ALL
