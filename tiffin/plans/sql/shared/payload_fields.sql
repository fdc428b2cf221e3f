-- Every message of a catalog topic with each of that topic's fields, and whether it decodes.
SELECT topic, partition_no, offset_no, broker_time, field, body IS NOT NULL AS is_object, found,
       CASE
           WHEN kind <> 'timestamp' THEN NULL
           WHEN found IN ('BIGINT', 'UBIGINT') THEN to_timestamp(text::BIGINT)
           WHEN text LIKE '____-__-__T%' THEN TRY_CAST(text AS TIMESTAMPTZ)
       END AS instant,
       coalesce(CASE kind
           WHEN 'string' THEN found <> 'NULL'
           WHEN 'boolean' THEN found = 'BOOLEAN'
           WHEN 'struct' THEN found = 'OBJECT'
           WHEN 'timestamp' THEN instant IS NOT NULL
           WHEN 'integer' THEN found LIKE '%BIGINT' AND TRY_CAST(text AS INTEGER) IS NOT NULL
           WHEN 'long' THEN found LIKE '%BIGINT' AND TRY_CAST(text AS BIGINT) IS NOT NULL
           ELSE found IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       END, false) AS decodes
FROM (
    SELECT *, json_type(body, '$.' || field) AS found,
           json_extract_string(body, '$.' || field) AS text
    FROM payloads JOIN catalog_fields USING (topic)
)
