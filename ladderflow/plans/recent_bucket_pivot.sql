-- with: flow_view
, dates AS (SELECT DISTINCT date FROM view ORDER BY date DESC LIMIT 5),
rr AS (SELECT * FROM view WHERE date IN (SELECT date FROM dates)),
buckets AS (SELECT DISTINCT duration_bucket FROM rr),
cells AS (SELECT duration_bucket, date, sum(coalesce(net_fund_flow, 0.0)) AS s FROM rr GROUP BY duration_bucket, date)
SELECT b.duration_bucket, d.date, coalesce(c.s, 0.0) / 100000000.0 AS flow_eok
FROM buckets b CROSS JOIN dates d LEFT JOIN cells c ON c.duration_bucket = b.duration_bucket AND c.date = d.date
