"""Detect and redact PII by scoring candidate spans with gradient-boosted trees.

`candidates` finds overlapping spans with permissive regexes and extracts format and context
features. `model` fits boosted trees to those features, calibrates a threshold per PII kind and
compiles the trees to a SQL expression, which `redaction` applies. Documents are processed row by
row using only DataFrame functions, without a shuffle.
"""
