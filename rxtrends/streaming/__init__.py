"""Streaming jobs that incrementally update tables as report and message files arrive.

Each run processes the files added since the last run on the same output folder, stops, and returns
the stored result. ``files_per_batch`` limits the micro-batch size. No watermarks are used, because
a report for any year can arrive at any time and must still be counted.
"""
