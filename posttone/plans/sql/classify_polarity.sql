SELECT k AS id, polarity, label FROM labelled
