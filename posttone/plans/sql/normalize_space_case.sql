SELECT id, lower(trim(regexp_replace(text, '[\p{Z}\t-\r\x1c-\x1f\x85]+', ' ', 'g'))) AS normalized
FROM first_accepted
