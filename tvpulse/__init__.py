"""tvpulse: PySpark analytics for TV beacon telemetry.

Beacon access-log lines become a configurable wide event table (with parse
status and client location), from which batch and streaming jobs compute
windowed counts, distinct devices, rankings and feed health, and keep serving
tables up to date. Named jobs live in :mod:`tvpulse.plans`.
"""
