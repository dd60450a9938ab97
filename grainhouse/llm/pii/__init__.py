"""Detect and redact personally identifiable information (PII).

Strict patterns produce the *base* spans (`patterns.py`). Loose patterns generate additional, overlapping
*candidates* (`candidates.py`). Boosted trees (`boosting.py`) score each candidate on its format and
context, and calibrated thresholds select those to redact (`detector.py`). The trees are trained on texts
with annotated spans; `examples.py` generates synthetic training data for users who have none.
"""
