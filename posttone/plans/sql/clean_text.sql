SELECT k AS id, clean_text FROM labelled
