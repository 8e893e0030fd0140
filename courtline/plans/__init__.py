"""Runnable plans: the staged load, incremental and correction flows, exports,
and the jobs that read their input tables from a folder."""
