-- Fragment: an aggregate, the gate's verdict on a non-empty group of bars.
CASE WHEN bool_or(date IS NULL) THEN 'null_date'
     WHEN bool_or(ticker IS NULL) THEN 'null_ticker'
     WHEN bool_or(close IS NULL) THEN 'null_close'
     WHEN count(*) > count(DISTINCT (date, ticker)) THEN 'duplicate'
     WHEN bool_or(close < 0) THEN 'negative_close'
     WHEN bool_or(volume < 0) THEN 'negative_volume'
     ELSE 'passed' END
