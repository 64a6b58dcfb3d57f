"""Data quality: guardrails that abort invalid loads, post-load checks and run history."""
