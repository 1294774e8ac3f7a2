SELECT CAST(date AS DATE) AS date, ticker, shares_outstanding, nav, aum
FROM daily_etf_raw
WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(date AS DATE) IS NOT NULL
