-- with: flow_view
SELECT date, duration_bucket, coalesce(sum(net_fund_flow), 0.0) AS flow_krw,
       coalesce(sum(net_fund_flow), 0.0) / 100000000.0 AS flow_eok
FROM view GROUP BY date, duration_bucket
