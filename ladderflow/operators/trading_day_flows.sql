-- with: flow_view
, days AS (SELECT DISTINCT date FROM trading_calendar WHERE is_open = 1),
kept AS (SELECT j.* FROM joined j JOIN days d ON j.date = d.date),
spans AS (SELECT ticker, any_value(target_date) AS target_date, min(date) AS first, max(date) AS last FROM kept GROUP BY ticker),
filled AS (
    SELECT d.date, s.ticker, s.target_date, k.ticker IS NOT NULL AS observed,
           last_value(k.shares_outstanding IGNORE NULLS) OVER so_far AS shares_outstanding,
           last_value(k.nav IGNORE NULLS) OVER so_far AS nav, last_value(k.aum IGNORE NULLS) OVER so_far AS aum
    FROM spans s JOIN days d ON d.date BETWEEN s.first AND s.last
    LEFT JOIN kept k ON k.ticker = s.ticker AND k.date = d.date
    WINDOW so_far AS (PARTITION BY s.ticker ORDER BY d.date ROWS UNBOUNDED PRECEDING)
),
before AS (
    SELECT *, lag(shares_outstanding) OVER w AS s0, lag(nav) OVER w AS n0,
           greatest(0.0, round(CAST(target_date - date AS DOUBLE) / 365.25, 4)) AS duration
    FROM filled WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT date, ticker, observed,
       CASE WHEN duration <= 0.5 THEN '0.5Y 이하' WHEN duration <= 1.0 THEN '1.0Y 구간'
            WHEN duration <= 1.5 THEN '1.5Y 구간' ELSE '2.0Y 이상' END AS duration_bucket,
       shares_outstanding, nav, aum,
       CASE WHEN s0 IS NULL OR n0 IS NULL THEN 0 ELSE shares_outstanding - s0 END AS net_shares_change,
       CASE WHEN s0 IS NULL OR n0 IS NULL THEN 0.0 ELSE (shares_outstanding - s0) * n0 END AS net_fund_flow
FROM before
