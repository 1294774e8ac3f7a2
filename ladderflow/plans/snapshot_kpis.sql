-- with: flow_view
SELECT max(date) AS latest_date, count(DISTINCT ticker) AS funds, CAST(coalesce(sum(aum), 0) AS BIGINT) AS total_aum
FROM view WHERE date = (SELECT max(date) FROM view)
