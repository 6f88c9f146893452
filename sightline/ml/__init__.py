"""Machine learning on tabular data: encoding, training, prediction, metrics and persistence."""
