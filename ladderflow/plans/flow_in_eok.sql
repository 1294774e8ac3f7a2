-- with: flow_view
SELECT date, ticker, net_fund_flow / 100000000.0 AS flow_eok FROM flow_rows
