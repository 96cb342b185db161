-- First delivery of each payload per topic, with its number of copies.
SELECT topic, arg_min(kafka_partition, (msg_ts, kafka_partition, kafka_offset)) AS kafka_partition,
    arg_min(kafka_offset, (msg_ts, kafka_partition, kafka_offset)) AS kafka_offset,
    min(msg_ts) AS msg_ts, value, count(*) AS copies
FROM topic_messages GROUP BY topic, value
