"""Models trained on the corpus and stored as corpus tables: indexes, themes and predictors."""
