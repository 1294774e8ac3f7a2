-- with: flow_view
, rng AS (SELECT greatest(min(date), CAST(max(date) - INTERVAL 20 DAY AS DATE)) AS s, max(date) AS e FROM view),
rows AS (SELECT * FROM view WHERE date BETWEEN (SELECT s FROM rng) AND (SELECT e FROM rng)),
totals AS (SELECT ticker, coalesce(sum(net_fund_flow), 0.0) AS total FROM rows GROUP BY ticker)
SELECT CAST(row_number() OVER (ORDER BY r.aum DESC NULLS LAST, r.ticker) AS INTEGER) AS rank,
       r.name, r.ticker, r.target_date, r.duration, r.aum, r.shares_outstanding,
       r.net_fund_flow / 100000000.0 AS flow_latest_eok, t.total / 100000000.0 AS flow_total_eok
FROM rows r JOIN totals t ON r.ticker = t.ticker
WHERE r.date = (SELECT max(date) FROM rows)
