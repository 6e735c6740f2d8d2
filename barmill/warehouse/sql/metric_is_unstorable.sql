-- Fragment: whether the mart refuses a row of metrics.
(length(ticker) > 20 OR greatest(abs(close::DOUBLE), abs(ma7), abs(ma30)) >= 99999999.99995
 OR greatest(abs(daily_return), volatility, 0) >= 9999.99995)
