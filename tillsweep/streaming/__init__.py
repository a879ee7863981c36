"""Streaming jobs that incrementally update stored tables as files arrive.

These jobs use no watermark: terminal data can arrive weeks late and financial records must not be
dropped. Each module's `start` starts or resumes one stream on a store folder and returns its query.
"""
