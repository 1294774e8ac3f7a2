-- with: flow_view
SELECT date, ticker, asset_class, duration_bucket, net_fund_flow FROM view WHERE asset_class = '회사채'
