SELECT k AS id, polarity, subjectivity FROM labelled
