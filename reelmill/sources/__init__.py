"""Readers for raw inputs, and readers and writers for the corpus stores."""
