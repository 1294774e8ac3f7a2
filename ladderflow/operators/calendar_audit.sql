-- with: flow_view
, days AS (SELECT DISTINCT date, is_open = 1 AS open FROM trading_calendar),
spans AS (SELECT ticker, min(date) AS first, max(date) AS last FROM raw GROUP BY ticker)
SELECT r.date, r.ticker, CASE WHEN dayofweek(r.date) IN (0, 6) THEN 'weekend' ELSE 'holiday' END AS issue,
       r.shares_outstanding, r.nav, r.aum
FROM raw r JOIN days d ON r.date = d.date WHERE NOT d.open
UNION ALL
SELECT d.date, s.ticker, 'missing', NULL, NULL, NULL
FROM spans s JOIN days d ON d.date BETWEEN s.first AND s.last AND d.open
WHERE NOT EXISTS (SELECT 1 FROM raw r WHERE r.ticker = s.ticker AND r.date = d.date)
