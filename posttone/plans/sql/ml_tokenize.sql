-- Words of each labelled post for the classifier: lower-cased text split at
-- every single white-space character (space, tab, newline, vertical tab,
-- form feed, carriage return); trailing empty words are dropped, so text of
-- only white space gives no words, and the empty text gives one empty word.
SELECT post_id,
       CASE WHEN text = '' THEN ['']
            WHEN regexp_full_match(text, '[ \t\n\x0b\x0c\r]*') THEN []::VARCHAR[]
            ELSE string_split_regex(regexp_replace(lower(text), '[ \t\n\x0b\x0c\r]+$', ''), '[ \t\n\x0b\x0c\r]')
       END AS words
FROM labelled_posts
WHERE text IS NOT NULL
