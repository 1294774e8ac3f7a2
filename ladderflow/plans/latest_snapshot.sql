-- with: flow_view
SELECT date, ticker, name, target_date, duration, aum, shares_outstanding, net_fund_flow
FROM view WHERE date = (SELECT max(date) FROM view)
