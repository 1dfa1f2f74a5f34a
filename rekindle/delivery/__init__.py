"""Message delivery: deduplicate recipients and send batches to a caller-supplied provider from parallel tasks."""
