"""Machine learning models trained on the log table. Training and scoring are both distributed and use every row."""
