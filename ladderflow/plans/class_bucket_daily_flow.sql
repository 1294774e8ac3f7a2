-- with: flow_view
SELECT date, asset_class, duration_bucket, coalesce(sum(net_fund_flow), 0.0) AS flow_krw,
       coalesce(sum(net_fund_flow), 0.0) / 100000000.0 AS flow_eok, count(DISTINCT ticker) AS funds
FROM view GROUP BY date, asset_class, duration_bucket
