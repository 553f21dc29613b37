-- Click times in epoch ms as timestamps.
SELECT seq, timestamps, epoch_ms(timestamps) AS event_ts FROM click_log
