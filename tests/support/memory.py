"""Helpers for measuring peak memory usage."""

import tracemalloc


def measure_peak_megabytes(func):
    """Call ``func`` and return its result and the peak memory allocated by Python and NumPy, in MiB."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1] / 2**20
    finally:
        tracemalloc.stop()
