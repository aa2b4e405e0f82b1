-- Destinations renamed by a whole-name pattern.
SELECT topic, "partition", "offset",
       CASE WHEN regexp_full_match(topic, 'crm\.crm_core\.(.*)')
            THEN regexp_replace(topic, '^crm\.crm_core\.(.*)$', 'priv.\1.cdc.v2') ELSE topic END AS new_topic
FROM (SELECT DISTINCT topic, "partition", "offset" FROM cdc_records)
