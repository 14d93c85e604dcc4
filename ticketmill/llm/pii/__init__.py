"""Detect and redact personally identifiable information (PII) using only DataFrame functions.

Permissive regexes generate candidate spans (:mod:`.candidates`). Gradient-boosted trees score each
span on its format and context, and a calibrated threshold is applied per kind (:mod:`.detector`).
The trees are trained on annotated texts, which :mod:`.examples` can synthesize from any corpus.
"""
