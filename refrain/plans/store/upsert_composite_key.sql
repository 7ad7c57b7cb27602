SELECT s, on_day, typed_id, i64, amount, make_timestamp(epoch_us(instant)) AS instant, xs
FROM typed_records
WHERE s IS NOT NULL AND on_day IS NOT NULL
QUALIFY typed_id = max(typed_id) OVER (PARTITION BY s, on_day)
