SELECT ticker, count(*) AS rows,
       min(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END) AS first_date,
       max(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END) AS last_date
FROM daily_etf_raw r
WHERE NOT EXISTS (SELECT 1 FROM etf_master m WHERE m.ticker = r.ticker)
GROUP BY ticker
