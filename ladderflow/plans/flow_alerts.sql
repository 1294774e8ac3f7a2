-- with: flow_view
, flows AS (SELECT date, ticker, name, net_fund_flow AS flow FROM view WHERE net_fund_flow IS NOT NULL),
recent AS (
    SELECT *, count(*) OVER w AS earlier, max(flow) OVER w AS most, min(flow) OVER w AS least FROM flows
    WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT date, ticker, name, CASE WHEN flow > 0 THEN 'inflow' ELSE 'outflow' END AS direction, flow AS net_fund_flow,
       (SELECT max(f.date) FROM flows f WHERE f.ticker = r.ticker AND f.date < r.date
           AND CASE WHEN r.flow > 0 THEN f.flow >= r.flow ELSE f.flow <= r.flow END) AS last_as_large
FROM recent r
WHERE earlier = 20 AND abs(flow) > 100000000 AND (flow > 0 AND flow > most OR flow < 0 AND flow < least)
