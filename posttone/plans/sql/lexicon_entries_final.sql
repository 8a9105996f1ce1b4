SELECT word, polarity, subjectivity, intensity, is_modifier FROM lexicon_entries
