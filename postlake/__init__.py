"""Batch and streaming analytics over social-media posts, their locations and their users."""

__version__ = "0.1.0"
