"""Models trained on order history. Each job holds out recent data so its output can be used to evaluate the model."""
