"""Structured Streaming jobs that incrementally update results as files arrive in a data folder."""
