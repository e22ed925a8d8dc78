"""Structured Streaming jobs that incrementally update tables as files, readings and requests arrive.

Corrections to readings can arrive years late, so no watermark could safely evict state. The jobs therefore
store their state in the Parquet tables they maintain, and each micro-batch reads back only the affected keys.
"""
