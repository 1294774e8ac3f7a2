-- with: flow_view
, days AS (
    SELECT duration_bucket, date, sum(net_fund_flow) / sum(prev_shares * prev_nav) AS flow_rate,
           sum(prev_shares * nav) / sum(prev_shares * prev_nav) - 1 AS nav_return
    FROM flow_rows WHERE nav > 0 AND prev_nav > 0 AND prev_shares > 0 AND net_fund_flow IS NOT NULL
    GROUP BY duration_bucket, date
),
placed AS (SELECT *, row_number() OVER (PARTITION BY duration_bucket ORDER BY date) AS at FROM days)
SELECT a.duration_bucket, CAST(b.at - a.at AS INTEGER) AS lag, count(*) AS pairs,
       CASE WHEN count(DISTINCT a.flow_rate) > 1 AND count(DISTINCT b.nav_return) > 1 THEN corr(a.flow_rate, b.nav_return) END AS correlation,
       avg(b.nav_return) FILTER (a.flow_rate > 0) AS after_inflow, avg(b.nav_return) FILTER (a.flow_rate < 0) AS after_outflow
FROM placed a JOIN placed b ON a.duration_bucket = b.duration_bucket AND b.at - a.at BETWEEN 0 AND 5
GROUP BY ALL
