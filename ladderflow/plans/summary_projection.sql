-- with: flow_view
, totals AS (SELECT ticker, coalesce(sum(net_fund_flow), 0.0) AS total FROM view GROUP BY ticker)
SELECT v.name, v.ticker, v.target_date, v.duration, v.aum, v.shares_outstanding, t.total AS period_flow
FROM view v JOIN totals t ON v.ticker = t.ticker
WHERE v.date = (SELECT max(date) FROM view)
