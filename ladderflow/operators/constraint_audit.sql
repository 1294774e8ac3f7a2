SELECT 'master_duplicate_ticker' AS rule,
       (SELECT count(*) FROM (SELECT ticker FROM etf_master GROUP BY ticker HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'master_null_name', (SELECT count(*) FROM etf_master WHERE name IS NULL)
UNION ALL SELECT 'master_null_target_date', (SELECT count(*) FROM etf_master WHERE target_date IS NULL)
UNION ALL SELECT 'master_null_asset_class', (SELECT count(*) FROM etf_master WHERE asset_class IS NULL)
UNION ALL SELECT 'master_bad_target_date',
       (SELECT count(*) FROM etf_master WHERE target_date IS NOT NULL AND NOT (
            regexp_full_match(target_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(target_date AS DATE) IS NOT NULL))
UNION ALL SELECT 'raw_duplicate_key',
       (SELECT count(*) FROM (SELECT date, ticker FROM daily_etf_raw GROUP BY date, ticker HAVING count(*) > 1))
UNION ALL SELECT 'raw_null_key', (SELECT count(*) FROM daily_etf_raw WHERE date IS NULL OR ticker IS NULL)
UNION ALL SELECT 'raw_bad_date',
       (SELECT count(*) FROM daily_etf_raw WHERE date IS NOT NULL AND NOT (
            regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(date AS DATE) IS NOT NULL))
UNION ALL SELECT 'raw_orphan_ticker',
       (SELECT count(DISTINCT ticker) FROM daily_etf_raw r
        WHERE ticker IS NOT NULL AND NOT EXISTS (SELECT 1 FROM etf_master m WHERE m.ticker = r.ticker))
