"""What a single task does with its bounded share of the rows, on numpy and Arrow arrays."""
