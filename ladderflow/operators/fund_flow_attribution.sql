-- with: flow_view
SELECT ticker, name, asset_class, first_date, last_date, rows, opening_value, closing_value,
       closing_value - opening_value AS value_change, net_flow, market_move,
       closing_value - opening_value - net_flow - market_move AS unexplained
FROM (
    SELECT ticker, max(name) AS name, max(asset_class) AS asset_class,
           min(date) AS first_date, max(date) AS last_date, count(*) AS rows,
           arg_min(CASE WHEN prev_shares IS NOT NULL AND prev_nav IS NOT NULL THEN prev_shares * prev_nav
                        ELSE shares_outstanding * nav END, date) AS opening_value,
           arg_max(shares_outstanding * nav, date) AS closing_value,
           sum(net_fund_flow) AS net_flow,
           coalesce(sum(CASE WHEN prev_shares IS NOT NULL AND prev_nav IS NOT NULL
                             THEN shares_outstanding * (nav - prev_nav) END), 0.0) AS market_move
    FROM derived
    GROUP BY ticker
) t
