"""Structured Streaming versions of the monitoring and send jobs, which resume from their checkpoints."""
