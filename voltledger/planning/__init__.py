"""Managed charging: estimate the peak power reduction from shifting load into idle time."""
