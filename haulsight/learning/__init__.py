"""Model training, evaluation and persistence with Spark ML."""
