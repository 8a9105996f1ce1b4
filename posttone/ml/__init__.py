"""The learned classifier: hashed term counts, IDF weights and a random forest."""
