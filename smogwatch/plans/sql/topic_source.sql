-- Every message of the two record topics.
SELECT topic, kafka_partition, kafka_offset, msg_ts, value FROM topic_messages WHERE topic IN ('airq.history', 'airq.live')
