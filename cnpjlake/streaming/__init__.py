"""Structured Streaming jobs over registry loads, landing listings and page fetches."""
