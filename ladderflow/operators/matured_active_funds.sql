-- with: flow_view
SELECT ticker, any_value(target_date) AS target_date, max(date) AS last_date,
       CAST(max(date) - any_value(target_date) AS INTEGER) AS days_past,
       count(*) FILTER (WHERE date > target_date) AS rows_after
FROM joined
GROUP BY ticker
HAVING max(date) > any_value(target_date)
