SELECT asset_id, count(log_return_1) AS n_returns, sqrt(240 * var_samp(log_return_1)) AS volatility
FROM $log_returns
GROUP BY ALL
