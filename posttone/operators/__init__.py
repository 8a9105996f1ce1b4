"""DataFrame operators: parsing and checks, dedupe, lexicon and scoring, enrichment, tracking, encoding."""
