"""Feature preparation, purchase models, tuning, explanations and the model store."""
