"""Writers for day partitions, outbox messages, models and text files."""
