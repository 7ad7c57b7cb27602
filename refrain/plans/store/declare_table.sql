SELECT * REPLACE (
    make_timestamp(epoch_us(instant)) AS instant,
    list_sort(list_filter(m, lambda entry, place:
        entry.k IS NOT NULL AND len(list_filter(m[place + 1:], lambda later: later.k = entry.k)) = 0)) AS m)
FROM typed_records
