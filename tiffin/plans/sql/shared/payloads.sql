-- Every message, with its payload as JSON if that is an object.
SELECT * EXCLUDE (parsed), CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS body
FROM (SELECT *, TRY_CAST(try(decode(value)) AS JSON) AS parsed FROM topic_messages)
