-- with: flow_view
SELECT * FROM view
