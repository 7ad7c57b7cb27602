SELECT * REPLACE (make_timestamp(epoch_us(window_start)) AS window_start) FROM window_partials
