-- Byte change of sized edits, split by bot flag.
SELECT change_id, "user", title, bot, length_new - length_old AS byte_change, CASE WHEN bot THEN 'bot' ELSE 'human' END AS route
FROM {{wiki_changes}} w WHERE length_old IS NOT NULL AND length_new IS NOT NULL AND bot IS NOT NULL
