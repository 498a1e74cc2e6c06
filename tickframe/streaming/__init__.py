"""Structured Streaming jobs: live indicators from quote loads and hourly bars from trades."""
