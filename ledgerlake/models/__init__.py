"""Machine learning models and approximate analytics. Training and scoring both run on Spark."""
