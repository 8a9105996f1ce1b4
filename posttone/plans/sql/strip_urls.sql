SELECT id, regexp_replace(text, 'https?://[^\p{Z}\t-\r\x1c-\x1f\x85]+|www\.[^\p{Z}\t-\r\x1c-\x1f\x85]+', ' ', 'g') AS stripped
FROM first_accepted
