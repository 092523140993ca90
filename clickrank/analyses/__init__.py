"""Batch analyses of e-commerce and web traffic, implemented as DataFrame transformations."""
