"""Profiles, gap windows, running totals and the distance kernels."""
