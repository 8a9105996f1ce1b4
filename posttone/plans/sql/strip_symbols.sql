SELECT id, regexp_replace(text, '[^a-zA-Z0-9''\p{Z}\t-\r\x1c-\x1f\x85]', ' ', 'g') AS stripped
FROM first_accepted
