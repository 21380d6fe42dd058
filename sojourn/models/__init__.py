"""Models trained on the cleaned sessions of a source collection, with their evaluation metrics."""
