-- with: flow_view
SELECT CAST(row_number() OVER (ORDER BY aum DESC NULLS LAST, ticker) AS INTEGER) AS position, ticker, aum, target_date
FROM view WHERE date = (SELECT max(date) FROM view)
