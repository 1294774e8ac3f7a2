-- with: flow_view
SELECT date, ticker, net_shares_change, net_fund_flow FROM derived
