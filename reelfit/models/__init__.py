"""Rating models and utilities for tuning and comparing them."""
