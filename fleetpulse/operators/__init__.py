"""Monitoring logic as pure DataFrame transformations that never read the system clock or write to a store."""
