-- Every non-empty live payload.
SELECT value FROM topic_messages WHERE topic = 'airq.live' AND length(value) > 0
