-- with: flow_view
SELECT DISTINCT ticker, name, name || ' (' || ticker || ')' AS label FROM view
