"""Training-data preparation jobs: filtering, near-duplicate search, scoring, tokenising and packing of text."""
