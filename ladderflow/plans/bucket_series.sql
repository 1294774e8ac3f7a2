-- with: flow_view
SELECT CASE duration_bucket WHEN '0.5Y 이하' THEN 1 WHEN '1.0Y 구간' THEN 2 WHEN '1.5Y 구간' THEN 3 ELSE 4 END AS series,
       duration_bucket, date, coalesce(sum(net_fund_flow), 0.0) / 100000000.0 AS flow_eok
FROM view GROUP BY date, duration_bucket
