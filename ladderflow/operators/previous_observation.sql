-- with: flow_view
SELECT date, ticker, prev_date, prev_shares, prev_nav FROM lagged
