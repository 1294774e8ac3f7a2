-- with: flow_view
SELECT date, shares_outstanding, net_fund_flow / 100000000.0 AS flow_eok,
       CASE WHEN net_fund_flow >= 0 THEN 'inflow' ELSE 'outflow' END AS direction
FROM view WHERE ticker = '0091K0'
