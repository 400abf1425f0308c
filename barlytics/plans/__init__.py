"""Pipelines composed from the operators: signals, backtests, batches of runs, sweeps."""
