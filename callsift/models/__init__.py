"""Jobs that train a Spark ML model, save it and score with the saved model."""
