"""Structured Streaming jobs: scoring the flow topic, archiving and monitoring
the result topic, explaining verdicts as they arrive, and card totals."""
