-- with: flow_view
SELECT CAST(row_number() OVER (ORDER BY date DESC) AS INTEGER) AS recency, date
FROM (SELECT DISTINCT date FROM view ORDER BY date DESC LIMIT 5)
