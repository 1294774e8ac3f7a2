-- with: flow_view
SELECT count(DISTINCT ticker) AS funds, max(date) AS latest_date FROM view
