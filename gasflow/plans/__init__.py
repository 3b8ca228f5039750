"""Whole jobs composed from the operators: L0 builds and incremental runs, L1 builds."""
