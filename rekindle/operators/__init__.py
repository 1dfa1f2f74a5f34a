"""Reusable DataFrame transformations for eligibility, scores, gating checks, segments and persisted state."""
