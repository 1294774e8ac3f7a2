-- with: flow_view
SELECT date, ticker, duration, duration_bucket, net_shares_change, net_fund_flow, flow_ma3, flow_ma5 FROM flow_rows
