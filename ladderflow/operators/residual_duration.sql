-- with: flow_view
SELECT date, ticker, days_to_target, duration FROM derived
