SELECT a.kpartition, a.koffset, a.id, a.text, l.clean_text, l.tokens, a.username, p.ts AS timestamp,
       a.like_count, a.retweet_count, l.polarity, l.subjectivity, l.label
FROM accepted_records a
JOIN labelled l ON l.k = struct_pack(p := a.kpartition, o := a.koffset)
JOIN parsed_times p USING (kpartition, koffset)
