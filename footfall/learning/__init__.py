"""Models trained on event data without sampling. All rows are scored on the executors."""
