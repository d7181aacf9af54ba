"""Text classifiers and the response-time model: scoring, training and evaluation."""
