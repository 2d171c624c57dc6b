"""Machine learning models trained on the conformed tables. Training and scoring both run on Spark."""
