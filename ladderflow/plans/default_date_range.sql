-- with: flow_view
SELECT min(date) AS first_date, max(date) AS last_date,
       greatest(min(date), CAST(max(date) - INTERVAL 20 DAY AS DATE)) AS start_date, max(date) AS end_date
FROM view
