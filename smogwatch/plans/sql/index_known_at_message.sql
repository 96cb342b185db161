-- The newest usable index answer of its commune that had landed when each message was sent.
WITH sent AS (
    SELECT topic, kafka_partition, kafka_offset, msg_ts, json_extract_string(value, '$.insee') AS insee,
        CASE WHEN regexp_full_match(json_extract_string(value, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(json_extract_string(value, '$.date'), '%Y-%m-%d') AS DATE) END AS date
    FROM topic_messages WHERE json_valid(value) AND json_type(value) = 'OBJECT'
),
placed AS (
    SELECT row_number() OVER () AS id, m.*, s.commune
    FROM sent m LEFT JOIN weather_sites s ON s.insee = m.insee WHERE m.date IS NOT NULL
),
ranked AS (
    SELECT p.id, a.date AS known_date, a.fetched_at, a.indices,
        row_number() OVER (PARTITION BY p.id ORDER BY a.date DESC, a.fetched_at DESC, a.indices.date DESC NULLS LAST, a.indices.valeur DESC NULLS LAST, a.indices.couleur_html DESC NULLS LAST, a.indices.qualificatif DESC NULLS LAST, a.indices.type_valeur DESC NULLS LAST) AS pick
    FROM placed p JOIN index_responses a ON a.commune = p.commune AND a.status = 200 AND a.indices IS NOT NULL
        AND a.fetched_at <= p.msg_ts AND a.date <= p.date
)
SELECT topic, kafka_partition, kafka_offset, insee, date, msg_ts, known_date, fetched_at,
    CASE WHEN regexp_full_match(trim(indices.valeur), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(indices.valeur) AS DOUBLE) END AS valeur, indices.qualificatif AS word, indices.type_valeur AS type_valeur
FROM placed LEFT JOIN (SELECT * FROM ranked WHERE pick = 1) USING (id)
