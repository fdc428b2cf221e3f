"""Models trained on historical events. The caller supplies the training data for each model."""
