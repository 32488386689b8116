"""DataFrame-to-DataFrame operators: cleaning, sequences, movement, trips and reports."""
