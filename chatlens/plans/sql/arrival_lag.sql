SELECT channel, count(*) AS messages,
  count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(ts)) / 1e6 > 60) AS late_60s,
  count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(ts)) / 1e6 > 3600) AS late_3600s,
  max((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS max_lag_seconds,
  min((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS min_lag_seconds
FROM msg GROUP BY channel
