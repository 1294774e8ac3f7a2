-- with: flow_view
, latest AS (SELECT max(date) AS d FROM view),
k AS (
    SELECT (SELECT sum(aum) FROM view WHERE date = (SELECT d FROM latest)) AS total_aum,
           (SELECT coalesce(sum(net_fund_flow), 0.0) FROM view) AS flow_krw,
           (SELECT count(DISTINCT ticker) FROM view WHERE date = (SELECT d FROM latest)) AS funds,
           (SELECT d FROM latest) AS latest_date
)
SELECT format('{:,.2f}', coalesce(total_aum, 0) / 100000000.0) || ' 억 원' AS aum_text,
       format('{:,.2f}', flow_krw / 100000000.0) || ' 억 원' AS flow_text,
       CAST(funds AS VARCHAR) || ' 개' AS funds_text,
       strftime(latest_date, '%Y-%m-%d') AS latest_text
FROM k
