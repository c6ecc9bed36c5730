"""DataFrame operators: patterns over sequences, windows and concatenation,
and bookkeeping over partitioned logs."""
