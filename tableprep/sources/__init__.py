"""Input readers and output writers. Files from previous runs are never overwritten or deleted."""
