"""Warehouse layers (raw, seed, staging, marts) and the jobs that write them."""
