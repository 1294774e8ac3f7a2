-- with: flow_view
, daily AS (SELECT date, coalesce(sum(net_fund_flow), 0.0) / 100000000.0 AS flow_eok FROM view GROUP BY date)
SELECT date, flow_eok, avg(flow_eok) OVER (ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ma3_eok FROM daily
