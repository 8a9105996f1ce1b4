SELECT id, regexp_replace(text, '@[\p{L}\p{N}_]+', ' ', 'g') AS stripped FROM first_accepted
