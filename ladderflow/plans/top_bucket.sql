-- with: flow_view
, b AS (SELECT duration_bucket, coalesce(sum(net_fund_flow), 0.0) AS flow_krw FROM view GROUP BY duration_bucket),
best AS (SELECT duration_bucket, flow_krw FROM b ORDER BY flow_krw DESC, duration_bucket LIMIT 1)
SELECT coalesce((SELECT duration_bucket FROM best), 'N/A') AS top_bucket,
       coalesce((SELECT flow_krw FROM best) / 100000000.0, 0.0) AS flow_eok
