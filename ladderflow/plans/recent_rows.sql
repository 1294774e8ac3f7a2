-- with: flow_view
SELECT date, ticker, duration_bucket, net_fund_flow FROM view
WHERE date IN (SELECT DISTINCT date FROM view ORDER BY date DESC LIMIT 5)
