WITH versions AS (SELECT DISTINCT * FROM trades),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY ticket ORDER BY modified_time DESC) AS age,
         count(*) OVER (PARTITION BY ticket, modified_time) AS alike FROM versions
)
SELECT * EXCLUDE (age, alike) FROM ranked WHERE age = 1 AND alike = 1
