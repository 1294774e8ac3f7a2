-- with: flow_view
, totals AS (SELECT ticker, coalesce(sum(net_fund_flow), 0.0) AS total FROM view GROUP BY ticker),
proj AS (
    SELECT v.ticker, v.duration, v.aum, v.shares_outstanding, t.total AS period_flow
    FROM view v JOIN totals t ON v.ticker = t.ticker
    WHERE v.date = (SELECT max(date) FROM view)
)
SELECT ticker,
       CASE WHEN duration IS NULL THEN '-' ELSE format('{:.2f}', duration) || '년' END AS duration_text,
       CASE WHEN aum IS NULL THEN '0' ELSE format('{:,.0f}', aum / 100000000.0) || '억 원' END AS aum_text,
       CASE WHEN shares_outstanding IS NULL THEN '0' ELSE format('{:,d}', shares_outstanding) || '좌' END AS shares_text,
       CASE WHEN period_flow IS NULL THEN '0' ELSE format('{:,.2f}', period_flow / 100000000.0) || '억 원' END AS flow_text
FROM proj
