"""Monitoring and audits for inputs, scores, runs, provider calls and delivered messages."""
