-- with: flow_view
SELECT date, ticker,
       CASE WHEN net_fund_flow >= 0 THEN 'inflow' WHEN net_fund_flow < 0 THEN 'outflow' END AS direction
FROM flow_rows
