SELECT k AS id, tokens FROM labelled
