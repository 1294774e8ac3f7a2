-- with: flow_view
SELECT date, ticker, CASE WHEN dayofweek(date) = 6 THEN 'Sat' ELSE 'Sun' END AS weekday,
       shares_outstanding, nav, aum
FROM raw
WHERE dayofweek(date) IN (0, 6)
