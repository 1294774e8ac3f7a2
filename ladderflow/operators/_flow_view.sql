raw AS (
    SELECT CAST(date AS DATE) AS date, ticker, shares_outstanding, nav, aum
    FROM daily_etf_raw
    WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(date AS DATE) IS NOT NULL
),
master_typed AS (
    SELECT ticker, name, asset_class, is_active,
           CASE WHEN regexp_full_match(target_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(target_date AS DATE) END AS target_date
    FROM etf_master
),
funds AS (
    SELECT ticker, name, asset_class, target_date FROM master_typed
    WHERE is_active = 1 AND target_date IS NOT NULL
),
joined AS (
    SELECT r.date, r.ticker, r.shares_outstanding, r.nav, r.aum, f.target_date, f.name, f.asset_class
    FROM raw r JOIN funds f ON r.ticker = f.ticker
),
lagged AS (
    SELECT *,
           lag(date) OVER (PARTITION BY ticker ORDER BY date) AS prev_date,
           lag(shares_outstanding) OVER (PARTITION BY ticker ORDER BY date) AS prev_shares,
           lag(nav) OVER (PARTITION BY ticker ORDER BY date) AS prev_nav
    FROM joined
),
derived AS (
    SELECT *,
           CAST(target_date - date AS INTEGER) AS days_to_target,
           greatest(0.0, round(CAST(target_date - date AS DOUBLE) / 365.25, 4)) AS duration,
           CASE WHEN prev_shares IS NULL OR prev_nav IS NULL THEN CAST(0 AS BIGINT)
                ELSE shares_outstanding - prev_shares END AS net_shares_change,
           CASE WHEN prev_shares IS NULL OR prev_nav IS NULL THEN 0.0
                ELSE (shares_outstanding - prev_shares) * prev_nav END AS net_fund_flow
    FROM lagged
),
flow_rows AS (
    SELECT *,
           CASE WHEN duration <= 0.5 THEN '0.5Y 이하' WHEN duration <= 1.0 THEN '1.0Y 구간'
                WHEN duration <= 1.5 THEN '1.5Y 구간' ELSE '2.0Y 이상' END AS duration_bucket,
           avg(net_fund_flow) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS flow_ma3,
           avg(net_fund_flow) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS flow_ma5
    FROM derived
),
view AS (
    SELECT date, ticker, name, asset_class, target_date, duration, duration_bucket, net_shares_change,
           net_fund_flow, flow_ma3, flow_ma5, shares_outstanding, nav, aum
    FROM flow_rows
)
