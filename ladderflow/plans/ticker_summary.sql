-- with: flow_view
, totals AS (SELECT ticker, coalesce(sum(net_fund_flow), 0.0) AS total FROM view GROUP BY ticker)
SELECT v.date, v.ticker, v.name, v.target_date, v.duration, v.aum, v.shares_outstanding,
       v.net_fund_flow AS net_fund_flow_latest, t.total AS net_fund_flow_total
FROM view v JOIN totals t ON v.ticker = t.ticker
WHERE v.date = (SELECT max(date) FROM view)
