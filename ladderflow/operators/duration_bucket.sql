-- with: flow_view
SELECT date, ticker, duration_bucket FROM flow_rows
