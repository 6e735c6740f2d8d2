WITH measured AS (
    SELECT date, ticker,
           avg(close::DOUBLE) OVER (series ROWS 19 PRECEDING) AS ma20,
           stddev_samp(close::DOUBLE) OVER (series ROWS 19 PRECEDING) AS deviation,
           if(high >= low, greatest(high - low, abs(high - lag(close) OVER series),
                                    abs(low - lag(close) OVER series)), NULL)::DOUBLE AS true_range
    FROM stock_prices
    WHERE close IS NOT NULL
    WINDOW series AS (PARTITION BY ticker ORDER BY date)
)
SELECT date, ticker, ma20, ma20 + 2 * deviation AS upper_band, ma20 - 2 * deviation AS lower_band,
       true_range,
       avg(true_range) OVER (PARTITION BY ticker ORDER BY date ROWS 13 PRECEDING) AS atr14
FROM measured
