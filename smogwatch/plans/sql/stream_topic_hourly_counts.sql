-- Messages, decodable messages and payload bytes per topic and broker hour.
SELECT topic, date_trunc('hour', msg_ts) AS hour_start, count(*) AS n_messages,
    count(*) FILTER (WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END) AS n_valid,
    sum(octet_length(encode(value))) AS n_bytes
FROM topic_messages GROUP BY ALL
