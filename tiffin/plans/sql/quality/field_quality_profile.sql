SELECT topic, field,
       count(*) FILTER (is_object AND found IS NULL) AS missing_count,
       count(*) FILTER (found = 'NULL') AS null_count,
       count(*) FILTER (found <> 'NULL' AND NOT decodes) AS wrong_type_count,
       count(*) FILTER (decodes) AS valid_count
FROM catalog_fields LEFT JOIN payload_fields USING (topic, field)
GROUP BY topic, field
