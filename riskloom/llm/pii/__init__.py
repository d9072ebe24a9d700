"""PII detection and redaction using only built-in Spark functions.

:mod:`.candidates` generates overlapping candidate spans, :mod:`.detector` classifies them with gradient-boosted trees
and redacts them, and :mod:`.examples` generates synthetic training texts for when no annotated data is available.
"""
