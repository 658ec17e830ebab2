"""Predict next year's top brand spenders and evaluate the predictions against a baseline."""
