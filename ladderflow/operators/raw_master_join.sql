-- with: flow_view
SELECT date, ticker, shares_outstanding, nav, aum, target_date FROM joined
