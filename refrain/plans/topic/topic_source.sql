SELECT topic_partition, topic_offset, value FROM topic_records
