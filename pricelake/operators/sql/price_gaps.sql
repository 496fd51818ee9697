WITH spans AS (SELECT coin_id, MIN(price_date) AS lo, MAX(price_date) AS hi FROM daily_prices GROUP BY coin_id),
days AS (SELECT coin_id, CAST(UNNEST(GENERATE_SERIES(lo, hi, INTERVAL 1 DAY)) AS DATE) AS missing_date FROM spans)
SELECT coin_id, missing_date
FROM days
ANTI JOIN daily_prices ON days.coin_id = daily_prices.coin_id AND days.missing_date = daily_prices.price_date
