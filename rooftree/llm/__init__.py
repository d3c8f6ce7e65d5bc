"""Text corpus preparation for language model training. Nothing else in Rooftree depends on it."""
