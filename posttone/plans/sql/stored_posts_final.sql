stored_posts AS (
    SELECT f.id, f.text, l.clean_text, l.tokens, f.username, p.ts AS timestamp,
           f.like_count, f.retweet_count, l.polarity, l.subjectivity, l.label
    FROM first_accepted f
    JOIN labelled l ON l.k = f.id
    JOIN parsed_times p ON p.kpartition = f.kpartition AND p.koffset = f.koffset
)
