-- Refined rows per local (Europe/Zurich) hour folder of their event time.
SELECT strftime(l, '%Y') AS year, strftime(l, '%m') AS month, strftime(l, '%d') AS day, strftime(l, '%H') AS hour,
       count(*) AS records
FROM (SELECT timezone('Europe/Zurich', event_time::TIMESTAMPTZ) AS l FROM {{refined_positions}} r)
GROUP BY ALL
