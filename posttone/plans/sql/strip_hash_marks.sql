SELECT id, replace(text, '#', ' ') AS stripped FROM first_accepted
