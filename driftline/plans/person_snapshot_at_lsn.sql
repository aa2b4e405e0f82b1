-- Person table as of the last lsn committed before 2025-10-26 UTC.
SELECT id, title, first_name, last_name, email, modifieddate
FROM (SELECT DISTINCT ON (id) * FROM {{person_changes_unwrapped}} u
      WHERE lsn <= (SELECT max(lsn) FROM {{change_events_parsed}} e
                    WHERE source_ts_ms < epoch_ms(TIMESTAMPTZ '2025-10-26 00:00:00+00'))
      ORDER BY id, lsn DESC)
WHERE NOT deleted
