-- with: flow_view
SELECT date, ticker, flow_ma3, flow_ma5 FROM flow_rows
